SELECT doc_id, length(replace(text, ' ', ''))::INT AS length_without_spaces,
    length(regexp_replace(text, '[^aeiouyаеёиоуыэюя]', '', 'g'))::INT AS vowels
FROM documents
