-- Expression: what a row adds to net sales.
coalesce(if(is_return, -sale_amount, sale_amount), 0)
