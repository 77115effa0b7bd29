SELECT first_row_id, last_row_id, members, members - 1 AS surplus FROM record_copies WHERE members > 1
