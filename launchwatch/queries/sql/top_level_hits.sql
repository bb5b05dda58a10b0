SELECT * FROM ${directory_slugs} WHERE NOT contains(slug, '/') AND NOT contains(slug, '?')
