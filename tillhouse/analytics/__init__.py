"""Sales, customer and product analytics over the order-item mart."""
