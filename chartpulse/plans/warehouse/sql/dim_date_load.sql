-- Without the surrogate id, whose values are free.
SELECT DISTINCT fecha, day(fecha)::INTEGER AS dia, month(fecha)::INTEGER AS mes,
    year(fecha)::INTEGER AS anio
FROM ({{scored_snapshots}}) ANTI JOIN dim_fecha USING (fecha)
WHERE fecha IS NOT NULL
