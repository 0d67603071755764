SELECT * REPLACE (totaldue::DOUBLE AS totaldue) FROM purchase_order WHERE status = 1 AND year(modifieddate) = 2014
