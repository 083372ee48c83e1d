"""Revenue, product, customer and herd analytics beyond the standard reports."""
