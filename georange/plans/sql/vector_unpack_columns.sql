-- Each vector spread into eight columns; missing elements are null (DuckDB).
SELECT point_id,
       scaled_open[1] AS v0, scaled_open[2] AS v1, scaled_open[3] AS v2, scaled_open[4] AS v3,
       scaled_open[5] AS v4, scaled_open[6] AS v5, scaled_open[7] AS v6, scaled_open[8] AS v7
FROM vector_points
