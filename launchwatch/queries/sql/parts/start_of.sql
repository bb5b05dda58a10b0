-- The instant at which the feed's date given begins.
timezone('America/Los_Angeles', ($1)::TIMESTAMP)
