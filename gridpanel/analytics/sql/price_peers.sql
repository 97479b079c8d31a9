-- The exact answer, which the job gives as long as it searches all states.
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY similarity DESC, peer))::INT AS peer_rank,
       peer, common_months, similarity
FROM state_similarities QUALIFY peer_rank <= 5
