-- Student ranking where each student takes the program of the first registered id not below theirs.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
means AS (
  SELECT year, student_id, CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade
  FROM marks GROUP BY year, student_id),
reg AS (SELECT student_id AS matched_student_id, program FROM student_programs WHERE program IS NOT NULL),
labelled AS (
  SELECT r.program, m.year, m.student_id, m.avg_grade
  FROM means m ASOF JOIN reg r ON m.student_id <= r.matched_student_id)
SELECT program, year,
       CAST(row_number() OVER (PARTITION BY program, year
                               ORDER BY avg_grade DESC, student_id) - 1 AS INTEGER) AS position,
       student_id, avg_grade
FROM labelled
