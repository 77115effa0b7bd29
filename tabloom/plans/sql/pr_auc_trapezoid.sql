SELECT title, run_no, class_id, trapezoid AS area, avg(trapezoid) OVER (PARTITION BY title, run_no) AS macro_area
FROM class_areas
