SELECT image_id, row_number() OVER (ORDER BY source_set <> 'train', image_id) - 1 AS row_no,
    flatten(pixels) AS features, label::INT AS label
FROM digit_images
