-- The default message wording, numbered from 0 within each tier.
SELECT * FROM (VALUES
    (50, 0, '@{handle} Early signs are good: {product} has more than {tier} votes. {link}'),
    (50, 1, '@{handle} People are noticing {product}. The count is above {tier}: {link}'),
    (50, 2, '@{handle} First milestone for {product}, with over {tier} votes today. {link}'),
    (50, 3, '@{handle} In case you have not looked yet, {product} is beyond {tier} votes: {link}'),
    (100, 0, '@{handle} Three digits: {product} now has more than {tier} votes. {link}'),
    (100, 1, '@{handle} Launch day is going well for {product}, at over {tier} votes. {link}'),
    (100, 2, '@{handle} More than {tier} people have backed {product} so far: {link}'),
    (100, 3, '@{handle} A good moment to thank your voters, as {product} is above {tier}. {link}'),
    (200, 0, '@{handle} {product} is among the day''s favourites, with over {tier} votes. {link}'),
    (200, 1, '@{handle} Few launches get this far: {product} has more than {tier} votes. {link}'),
    (200, 2, '@{handle} A day to remember for {product}, now beyond {tier} votes: {link}'),
    (200, 3, '@{handle} Well earned. Over {tier} voters chose {product} today. {link}')
) AS wording (tier, choice, template)
