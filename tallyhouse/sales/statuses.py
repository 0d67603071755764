"""Status codes of the order tables."""

SHIPPED = 5
"""``order_header.status`` of an order that has shipped."""

PENDING = 1
"""``purchase_order.status`` of an order that is awaiting approval."""

REJECTED = 3
"""``purchase_order.status`` of an order that was rejected."""

COMPLETE = 4
"""``purchase_order.status`` of an order that has been fulfilled."""
