-- Score and step output of every vector with weight set w_guard.
WITH s AS (
  SELECT v.vector_id, v.engine_id, CASE WHEN v.inputs IS NULL OR len(v.inputs) = 0 OR len(v.inputs) <> len(w.weights)
                 OR list_count(v.inputs) <> len(v.inputs) THEN NULL
            ELSE list_reduce(list_transform(list_zip(v.inputs, w.weights), lambda x: x[1] * x[2]), lambda a, b: a + b) + w.bias END AS score
  FROM input_vectors v, (SELECT * FROM weight_sets WHERE weight_set = 'w_guard') w)
SELECT vector_id, engine_id, score,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0 AND NOT isnan(score) THEN 1 ELSE 0 END AS healthy
FROM s
