WITH finite AS (
    SELECT row_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id))) THEN COLUMNS(* EXCLUDE (row_id))::DOUBLE END
    FROM (SELECT row_id, customer_age, quantity, unit_price, discount_rate, store_rating, total_sales FROM retail_train)
)
SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), median(COLUMNS(* EXCLUDE (row_id))) OVER ()) FROM finite
