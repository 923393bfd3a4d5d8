"""Dashboard datasets: reports, KPI cards and the history explorer."""
