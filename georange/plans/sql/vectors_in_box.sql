-- Vector points inside the closed hypercube of half-width 0.3 around the origin (DuckDB).
SELECT point_id FROM vector_points
WHERE scaled_open IS NOT NULL AND len(scaled_open) = 8
  AND list_bool_and(list_transform(scaled_open, lambda v: v IS NOT NULL AND isfinite(v)
                                       AND v >= 0.0 - 0.3 AND v <= 0.0 + 0.3))
