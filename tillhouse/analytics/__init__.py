"""Reports on sales, products, customers and inventory."""
