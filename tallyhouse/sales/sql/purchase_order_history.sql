SELECT
    purchaseorderid, revisionnumber, vendorid, status,
    totaldue::DOUBLE AS totaldue,
    modifieddate AS valid_from,
    lead(modifieddate) OVER (PARTITION BY purchaseorderid ORDER BY revisionnumber) AS valid_to,
    revisionnumber = max(revisionnumber) OVER (PARTITION BY purchaseorderid) AS is_current
FROM (SELECT DISTINCT * FROM purchase_order)
