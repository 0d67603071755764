SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1
