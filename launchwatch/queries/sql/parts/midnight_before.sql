-- The start of the feed's day at the instant given.
timezone('America/Los_Angeles', ${local_day_of $1}::TIMESTAMP)
