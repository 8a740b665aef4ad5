-- Each student's program from the latest #:P cell.
SELECT row_key AS student_id, arg_max(value, written_at) AS program
FROM student_cells WHERE family = '#' AND qualifier = 'P' GROUP BY row_key
