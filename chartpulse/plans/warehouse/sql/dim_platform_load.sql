-- Without the surrogate id, whose values are free.
SELECT platform AS nombre FROM historical_events WHERE platform IS NOT NULL
EXCEPT
SELECT nombre FROM dim_plataforma
