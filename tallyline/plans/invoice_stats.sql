-- Per shop: invoice count, total, paid and overdue counts, average and a count per status.
SELECT shop_id, count(*)::BIGINT AS invoices, sum(total_amount) AS total_amount,
       count(*) FILTER (WHERE status = 'PAID')::BIGINT AS paid,
       count(*) FILTER (WHERE status = 'OVERDUE')::BIGINT AS overdue,
       sum(total_amount) / count(*) AS average_amount,
       MAP(['DRAFT', 'PENDING', 'PROCESSING', 'COMPLETED', 'PAID', 'PARTIALLY_PAID', 'FAILED', 'OVERDUE',
            'CANCELLED', 'REFUNDED', 'PARTIALLY_REFUNDED'],
           [count(*) FILTER (WHERE status = 'DRAFT')::BIGINT, count(*) FILTER (WHERE status = 'PENDING')::BIGINT,
            count(*) FILTER (WHERE status = 'PROCESSING')::BIGINT, count(*) FILTER (WHERE status = 'COMPLETED')::BIGINT,
            count(*) FILTER (WHERE status = 'PAID')::BIGINT, count(*) FILTER (WHERE status = 'PARTIALLY_PAID')::BIGINT,
            count(*) FILTER (WHERE status = 'FAILED')::BIGINT, count(*) FILTER (WHERE status = 'OVERDUE')::BIGINT,
            count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT, count(*) FILTER (WHERE status = 'REFUNDED')::BIGINT,
            count(*) FILTER (WHERE status = 'PARTIALLY_REFUNDED')::BIGINT]) AS status_counts
FROM invoices GROUP BY shop_id
