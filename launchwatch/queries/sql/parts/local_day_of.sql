-- The feed's date at the instant given.
timezone('America/Los_Angeles', $1)::DATE
