"""Default business rules. Every job accepts overrides as arguments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# The time zone that defines the launch feed's day boundaries.
FEED_TIME_ZONE = "America/Los_Angeles"

# The vote counts that a product must exceed to trigger an alert.
THRESHOLDS = (50, 100, 200)

# The delay between consecutive messages in a run.
SEND_INTERVAL_SECONDS = 10

# The directory roles that qualify a person as a stakeholder.
STAKEHOLDER_ROLES = ("founder", "past_investor", "board_member", "advisor")

# The URL prefix of the directory's company pages, and the host of social profile URLs.
DIRECTORY_PREFIX = "https://dir.example/"
SOCIAL_HOST = "social.example"

# Message templates by tier. The placeholders are {handle}, {product}, {link} and {tier}.
TEMPLATES = {
    50: (
        "@{handle} Early signs are good: {product} has more than {tier} votes. {link}",
        "@{handle} People are noticing {product}. The count is above {tier}: {link}",
        "@{handle} First milestone for {product}, with over {tier} votes today. {link}",
        "@{handle} In case you have not looked yet, {product} is beyond {tier} votes: {link}",
    ),
    100: (
        "@{handle} Three digits: {product} now has more than {tier} votes. {link}",
        "@{handle} Launch day is going well for {product}, at over {tier} votes. {link}",
        "@{handle} More than {tier} people have backed {product} so far: {link}",
        "@{handle} A good moment to thank your voters, as {product} is above {tier}. {link}",
    ),
    200: (
        "@{handle} {product} is among the day's favourites, with over {tier} votes. {link}",
        "@{handle} Few launches get this far: {product} has more than {tier} votes. {link}",
        "@{handle} A day to remember for {product}, now beyond {tier} votes: {link}",
        "@{handle} Well earned. Over {tier} voters chose {product} today. {link}",
    ),
}

# Fallback templates for thresholds without tier-specific ones.
GENERAL_TEMPLATES = (
    "@{handle} {product} has more than {tier} votes. {link}",
    "@{handle} A new milestone for {product}: over {tier} votes. {link}",
    "@{handle} More than {tier} people have voted for {product}: {link}",
    "@{handle} Good news, {product} is above {tier} votes today. {link}",
)


@dataclass(frozen=True)
class AlertRules:
    """Alert configuration: time zone, vote thresholds, send interval and message templates."""

    time_zone: str = FEED_TIME_ZONE
    thresholds: Sequence[int] = THRESHOLDS
    send_interval_seconds: int = SEND_INTERVAL_SECONDS
    templates: Mapping[int, Sequence[str]] = field(default_factory=TEMPLATES.copy)

    def __post_init__(self) -> None:
        if (
            not self.thresholds
            or min(self.thresholds) <= 0
            or len(set(self.thresholds)) < len(self.thresholds)
        ):
            raise ValueError(
                f"thresholds must be distinct positive numbers, not {self.thresholds}"
            )
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {self.time_zone}") from None

    def templates_for(self, tier: int) -> Sequence[str]:
        """Return the message templates for ``tier``, falling back to ``GENERAL_TEMPLATES``."""
        return self.templates.get(tier) or GENERAL_TEMPLATES


DEFAULT_RULES = AlertRules()
