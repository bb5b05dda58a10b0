"""Synthetic labelled sentences for training the default PII model. All values are randomly generated."""

import random
import re
import string

from launchwatch.llm.semi_crf import Span
from launchwatch.llm.span_features import GIVEN_NAMES, TITLES

# Templates for each PII kind and for non-PII values. ``#`` is any digit, ``%`` a non-zero digit, ``<a|b>`` a choice
# of alternatives, and ``{name}`` a placeholder filled by ``_generate_placeholder_value``.
FORMATS = {
    "email": (
        "{word}<|#|.##|.{word}|_{word}|+{word}|-{word}>@{word}<|#|-{word}><||.{word}>.<com|org|net|de|fr|io|{word}>",
        "{word}<|##|.{word}| dot {word}> <at|AT|@> {word}<|#> <dot|DOT> <com|org|net|de|{word} dot com>",
        "{word}<|##|.{word}>< [at] | (at) |[at]|(at)>{word}< [dot] | (dot) |[dot]|(dot)><com|org|net|de>",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}.{byte}.{byte}.{byte}",
        "<2001|2a02|fe80>:{hex4}:<{hex4}:{hex4}:{hex4}:{hex4}:{hex4}|{hex4}:|>:{hex4}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3###< ###### |-######-|######>#####",
    ),
    "phone": (
        "+<1|%#> <(###) ###-####|### ### ####|###-###-####|## #######|# ## ## ## ##>",
        "+%##########",
        "<(###) ###-####|###-###-####|###.###.####|1-###-###-####>",
        "0<%# #######|%## ### ####|% ## ## ## ##|%##/#######|%### ######>",
    ),
    "national_id": ("###-##-####",),
    "account": (
        "<DE|FR|ES|GB|NL>##< #### #### #### #### ##|##################| #### #### #### #### ####>",
    ),
    "secret": (
        "{hex32}",
        "{hex40}",
        "{hex64}",
        "<sk|pk|key|ghp><_|-|_live_><{code}|{code}|{letters}>",
        "{code}",
        "{CODE}",
        "{letters}",
    ),
    "name": (
        f"<{'|'.join(TITLES)}><.|> <{{Word}}|{{Word}} {{Word}}|{{given}} {{Word}}>",
        "{given}<|||| {given}| {initial}.> {Word}<||||-{Word}>",
    ),
    "address": (
        "%<|#|##|###> {Word}<| {Word}> <Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd>",
        "{Word}<straße|strasse|gasse|allee|platz|weg> %<|#><|, %#### {Word}>",
    ),
}
NON_PII_FORMATS = (
    "%<|#|##|###|####|#####|######|#######>",
    "<19|20>##<||-0%-1#|-19##|/##| and 20##|, 20##, 20##| 19## 20## 20##>",
    "<1#|%>/<%|1#>/20##",
    "1#.0%.20##",
    "<1#|%>:##<|:##| pm>",
    "<$|€|>%<|#|##>.<#|##>",
    "<$|>%#,###<|,###|.##>",
    "%<|#|##>< ###|.###| 000 000>",
    "<version|Version|v|release|section|{WORD}-{WORD}> %<|.#|.#|.#.#|.##.#>",
    "%##.%###.#.%##",
    "<page|pages|room|No.|chapter|line> %<|#><|-%##>",
    "%#<th|st|kg|km| km|x%#| + %# = %#>",
    "<{word}|{WORD}><%|%#|-%#>",
    "<[%#]|(%)|(19##)|% % %|%# %# %# %#>",
    "<https://|http://www.|>{word}<|#>.<com|org|de>/{word}<|/%###|/{word}/%####><?{word}=%|-%.html|/%>",
    "<{word}_%#.{word}|{word}.{word}(%, %#)|{word}[%] = %.######|{hex7}>",
    "<get|set|{word}>{Word}{Word}<|{Word}>",
    "%<|#>.<##########|###############|################|####################>",
    "<results|scores|values|counts|sizes|totals|{word}><:| of| were> %## %## %###<| %##| %# %###>",
    "%<|#|##> %## %## %###<| %#>",
    "ISBN 978-#-###-#####-#",
    "<@{word}|{word} @ %|the dot|dot|a dot at|Dr|Mr and Mrs {word}>",
)
# Context words that typically precede each PII kind.
CONTEXT_PREFIXES = {
    "email": "<mail|email:|contact|to> ",
    "ip": "<host|from|IP|address> ",
    "card": "<card|visa|number:> ",
    "phone": "<call|tel.|Tel:|phone|fax> ",
    "national_id": "<SSN|ssn:> ",
    "account": "<IBAN|account> ",
    "secret": "<token|TOKEN|key|secret|password|api_key>< = \"|=|: | = '>",
}
# Formats that count as PII only after a context prefix.
PREFIXED_FORMATS = {"phone": ("%## ### ####", "%## %## %###")}
_SUFFIXES = '<||||||||.|.|,|,|;|!|!!|?|)|"|***|$$$|{sign}>'
_FILLERS = "<{word}|{word}|{word}|{Word}|{WORD}|the|of|and|in|at|to|from|number|a|is|de|la|der|und>"


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate labelled sentences that mix random filler words with PII and non-PII values."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for segment in range(3):
        for _ in range(rng.choice((0, 1, 2, 3, 4))):
            # Use lowercase after a name, since a capitalised word would read as part of it.
            after_name = (
                spans and spans[-1][0] == "name" and spans[-1][2] + 1 == len(text)
            )
            text += _fill_template(
                ("{word}" if after_name else _FILLERS) + _SUFFIXES, rng
            ) + rng.choice("      \n")
        if segment == 2:
            break
        if rng.random() < 0.4:
            text += _fill_template(rng.choice(NON_PII_FORMATS), rng)
        else:
            kind = rng.choices(
                list(FORMATS), [len(formats) + 1 for formats in FORMATS.values()]
            )[0]
            has_prefix = rng.random() < 0.3
            text += _fill_template(
                CONTEXT_PREFIXES.get(kind, "") if has_prefix else '<|||||||(|">', rng
            )
            value = _fill_template(
                rng.choice(FORMATS[kind] + PREFIXED_FORMATS.get(kind, ()) * has_prefix),
                rng,
            )
            value = (
                value.upper()
                if kind in ("email", "secret", "name") and rng.random() < 0.1
                else value
            )
            spans.append((kind, len(text), len(text) + len(value)))
            text += value
        text += _fill_template(_SUFFIXES, rng) + " "
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    template = re.sub(
        "<([^>]*)>", lambda match: rng.choice(match[1].split("|")), template
    )
    template = re.sub(
        "[#%]", lambda match: str(rng.randint(match[0] == "%", 9)), template
    )
    return re.sub(
        r"\{(\w+)\}", lambda match: _generate_placeholder_value(match[1], rng), template
    )


def _generate_placeholder_value(name: str, rng: random.Random) -> str:
    if name == "byte":
        return str(
            rng.choice((rng.randrange(256), rng.randrange(256), rng.randrange(10)))
        )
    if name in ("given", "initial"):
        return rng.choice(GIVEN_NAMES if name == "given" else string.ascii_uppercase)
    if name == "sign":
        return rng.choice(("###", "%%%", "&&&", " |", " -", ":"))
    if name.startswith("hex"):
        return "".join(rng.choices("0123456789abcdef", k=int(name[3:])))
    if name.lower() == "code":
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 41))
        )
    elif name == "letters":
        value = "".join(rng.choices(string.ascii_letters, k=rng.randint(20, 41)))
    else:
        value = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    return (
        value.upper() if name.isupper() else value.title() if name.istitle() else value
    )
