-- Final state of the streamed cell writes: the latest version of every cell.
SELECT row_key, family, qualifier, arg_max(value, written_at) AS value,
       timezone('UTC', max(written_at)) AS written_at
FROM grade_cells GROUP BY row_key, family, qualifier
