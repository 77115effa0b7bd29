SELECT row_id, letters IS NOT DISTINCT FROM list_reverse(letters) AS is_palindrome,
    regexp_replace(product_name, '(?s)^(..).', '\1*') AS masked_name
FROM (SELECT *, regexp_extract_all(lower(product_name), '[^ ]') AS letters FROM retail_train)
