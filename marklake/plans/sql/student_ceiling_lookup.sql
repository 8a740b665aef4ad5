-- Each graded student id and the first registered id not below it.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
probes AS (SELECT DISTINCT student_id FROM marks),
reg AS (SELECT student_id AS matched_student_id, program FROM student_programs WHERE program IS NOT NULL)
SELECT p.student_id, r.matched_student_id, r.program, r.matched_student_id = p.student_id AS exact
FROM probes p ASOF JOIN reg r ON p.student_id <= r.matched_student_id
