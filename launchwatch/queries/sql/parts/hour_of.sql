-- The start of the UTC hour of the instant given.
timezone('UTC', date_trunc('hour', timezone('UTC', $1)))
