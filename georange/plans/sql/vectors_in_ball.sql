-- Vector points within the closed ball of radius 0.6 around the origin, with
-- their distance (DuckDB).
WITH pts AS (
    SELECT point_id, scaled_open AS p FROM vector_points
    WHERE scaled_open IS NOT NULL AND len(scaled_open) = 8
      AND list_bool_and(list_transform(scaled_open, lambda v: v IS NOT NULL AND isfinite(v)))
), d AS (
    SELECT point_id,
           sqrt((p[1]-0.0)*(p[1]-0.0) + (p[2]-0.0)*(p[2]-0.0) + (p[3]-0.0)*(p[3]-0.0) + (p[4]-0.0)*(p[4]-0.0)
              + (p[5]-0.0)*(p[5]-0.0) + (p[6]-0.0)*(p[6]-0.0) + (p[7]-0.0)*(p[7]-0.0) + (p[8]-0.0)*(p[8]-0.0)) AS distance
    FROM pts
)
SELECT point_id, distance FROM d WHERE distance <= 0.6
