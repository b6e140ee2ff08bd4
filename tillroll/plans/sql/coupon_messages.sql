SELECT 'Congratulations ' || c.customer_name
  || '! You are eligible for a coupon of 75% off upto 5000 INR to be redeemed till '
  || strftime(current_date + 30, '%B %d %Y') || '. You can find that in your email.' AS message
FROM product_sales_fact s JOIN (SELECT DISTINCT * FROM customer_dim) c ON s.customer_id = c.customer_id
GROUP BY s.cust_usage, c.customer_name
HAVING count(s.amount_paid) = 2
