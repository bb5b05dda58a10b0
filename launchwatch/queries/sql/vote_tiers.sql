SELECT product_id, votes_count, ${tier_of votes_count} AS tier FROM product_counts
