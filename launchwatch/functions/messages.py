"""Message template selection and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchwatch.rules import DEFAULT_RULES, AlertRules

# Template placeholders, in the order their values are passed to the formatter.
_PLACEHOLDERS = ("{handle}", "{product}", "{link}", "{tier}")


def pick_template(
    product_id: str, tier: str, handle: str, rules: AlertRules = DEFAULT_RULES
) -> Column:
    """Select one of the tier's templates by hash, so the choice is uniform and deterministic across retries."""
    key_hash = F.expr(
        f"bigint(conv(left(md5(concat_ws('|', {product_id}, {tier}, {handle})), 8), 16, 10))"
    )
    tiers = list(rules.thresholds)
    templates = F.map_from_arrays(
        F.lit(tiers),
        F.lit([list(rules.templates_for(threshold)) for threshold in tiers]),
    )
    choices = templates[F.col(tier).cast("int")]
    return F.get(choices, (key_hash % F.size(choices)).cast("int"))


def render_message(
    template: Column | str, handle: str, product_name: str, link: str, tier: str
) -> Column:
    """Render a template in a single pass, so values that look like placeholders are not substituted again."""
    format_string = F.replace(template, F.lit("%"), F.lit("%%"))
    for position, placeholder in enumerate(_PLACEHOLDERS, start=1):
        format_string = F.replace(
            format_string, F.lit(placeholder), F.lit(f"%{position}$s")
        )
    return F.printf(
        format_string, handle, F.coalesce(product_name, F.lit("")), link, tier
    )
