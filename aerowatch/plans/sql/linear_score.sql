-- Score of every vector under every weight set.
SELECT v.vector_id, w.weight_set, CASE WHEN v.inputs IS NULL OR len(v.inputs) = 0 OR len(v.inputs) <> len(w.weights)
                 OR list_count(v.inputs) <> len(v.inputs) THEN NULL
            ELSE list_reduce(list_transform(list_zip(v.inputs, w.weights), lambda x: x[1] * x[2]), lambda a, b: a + b) + w.bias END AS score
FROM input_vectors v, weight_sets w
