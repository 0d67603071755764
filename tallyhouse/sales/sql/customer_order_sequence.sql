WITH shipped AS (
    SELECT * FROM order_header WHERE status = 5 AND customerid IS NOT NULL
)
SELECT
    salesorderid, customerid,
    row_number() OVER in_sequence AS order_no,
    first_value(salesorderid) OVER in_sequence AS first_orderid,
    orderdate::DATE - lag(orderdate::DATE) OVER in_sequence AS days_since_prev,
    lead(orderdate::DATE) OVER in_sequence - orderdate::DATE AS days_to_next,
    (sum(subtotal) OVER in_sequence)::DOUBLE AS running_value
FROM shipped
WINDOW in_sequence AS (PARTITION BY customerid ORDER BY orderdate, salesorderid)
