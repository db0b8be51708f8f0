-- The targets of every batch and receipt, and a total row for each.
SELECT side, object_id, false AS is_total, target, linked_amount, line_count, line_statuses FROM labelled_splits
UNION ALL
SELECT side, object_id, true, 'Grand Total', ifnull(sum(linked_amount), 0), sum(line_count)::BIGINT, ''
FROM labelled_splits GROUP BY side, object_id
