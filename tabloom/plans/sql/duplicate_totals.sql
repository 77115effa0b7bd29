SELECT coalesce(sum(members), 0)::BIGINT AS members, coalesce(sum(members - 1), 0)::BIGINT AS surplus
FROM record_copies WHERE members > 1
