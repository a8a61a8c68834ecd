"""DataFrame operators of the delivery-note engine."""
