"""PII kind definitions and the labeling functions that vote on candidate spans.

Patterns use possessive quantifiers and lookbehinds so that they run in linear time and constant
stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: small lookup lists of well-known values.
MAIL_HOSTS = (
    "gmail.com",
    "gmx.de",
    "hotmail.com",
    "icloud.com",
    "outlook.com",
    "yahoo.com",
)
ROLE_MAILBOXES = ("info", "no-reply", "noreply", "postmaster", "sales", "support")
RESERVED_NETWORKS = ("0.", "127.", "255.")
CARD_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011")
TOLL_FREE_CODES = ("800", "833", "844", "855", "866", "877", "888")
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "PL",
    "PT",
)
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk_live_", "xoxb-")
GIVEN_NAMES = (
    "Ahmed Alice Anna Carlos Carmen David Elena Emma Fatima Hans James Jean John José Julia "
    "Laura Linda Maria Marie Mary Michael Mohammed Olivia Peter Pierre Priya Robert Sarah Sophie "
    "Thomas William"
).split()
PLACE_WORDS = (
    "East",
    "Fort",
    "Lake",
    "Los",
    "Mount",
    "New",
    "North",
    "San",
    "South",
    "West",
)
STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
TITLES = (
    "Dear",
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Señor",
)
# Words indicating that the following number or name identifies a thing rather than a person.
COUNTER_CUES = (
    "build commit invoice isbn model order release serial sku tracking version".split()
)


def _any_of(words) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_valid_national_id(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


def _is_valid_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    """Rules, mostly regexes, for generating and labeling candidates of one PII kind.

    A text is searched only if it contains the ``needs`` character, or a digit if that is unset.
    A match of a ``certain`` kind is PII if and only if it passes the ``valid`` check, if any.
    For other kinds, the classifier decides.
    """

    name: str
    pattern: str
    cues: str
    needs: str | None = None
    certain: bool = False
    valid: Callable[[Column], Column] | None = None
    typical: str | None = None
    personal: str | None = None
    impersonal: str | None = None


_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact|e-?mail|mailto|write",
        certain=True,
        typical=r"\.[A-Za-z]{2,}$",
        personal=f"(?i)@{_any_of(MAIL_HOSTS)}$",
        impersonal=f"(?i)^{_any_of(ROLE_MAILBOXES)}@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        cues="address|client|host|ip|login",
        certain=True,
        valid=_has_valid_octets,
        impersonal=f"^{_any_of(RESERVED_NETWORKS)}",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        cues="amex|card|credit|mastercard|visa",
        certain=True,
        valid=_is_valid_card,
        typical=r"^[0-9]{4}(?:[ -][0-9]{4}){3}$",
        personal=f"^{_any_of(CARD_ISSUERS)}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        certain=True,
        valid=_is_valid_phone,
        typical=r"^\+[1-9][0-9]{0,2}[ .-]",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9].)[0-9]{2,3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
        typical=r"^(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-",
        impersonal=rf"^\(?{_any_of(TOLL_FREE_CODES)}",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        cues="social security|ssn|taxpayer",
        valid=_is_valid_national_id,
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues="account|bank|iban|transfer",
        valid=_is_valid_iban,
        impersonal=f"^(?!{_any_of(IBAN_COUNTRIES)})",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        cues="api_?key|bearer|key|password|secret|token",
        personal=f"^{_any_of(KEY_PREFIXES)}",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_any_of(STREET_TYPES)}(?!\pL)",
        cues="address|deliver|lives?|resides?|ship",
        typical=r"^[0-9]+ \pL+ \pL+$",
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\pL.)\p{{Ll}}++ \p{{Lu}}(?<!{_any_of(TITLES)} .)\p{{Ll}}++(?!\pL)",
        needs=" ",
        cues=f"{_any_of(TITLES)}|name is|signed",
        personal=f"^{_any_of(GIVEN_NAMES)} ",
        impersonal=f"^{_any_of(PLACE_WORDS)} | {_any_of(STREET_TYPES)}$",
    ),
)

LABELERS = ("format", "checksum", "gazetteer", "cue", "counter_cue")
SPAN_FEATURES = ("quoted", "assigned", "opens_sentence", "long")


def labeler_votes(kind_index: Column, match: Column) -> Column:
    """Return the vote (1, -1 or 0 to abstain) of each of ``LABELERS`` on a match of the given kind."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    is_kind = [kind_index == index for index in range(len(PII_KINDS))]

    def vote_by_kind(rule_name: str, vote_fn: Callable) -> Column:
        rules = zip(is_kind, (getattr(kind, rule_name) for kind in PII_KINDS))
        vote = F.coalesce(
            *(F.when(applies, vote_fn(rule)) for applies, rule in rules if rule)
        )
        return F.coalesce(vote.cast("int"), F.lit(0))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?i)(?<!\pL)(?:{cues})(?:\W+(?:at|is|me|no|number|on|to))*\W*\z"
        )

    is_embedded = before.rlike(r"(?:/|\w-)\z") | after.rlike(r"^(?:/|-\w)")
    return F.array(
        vote_by_kind("typical", value.rlike),
        vote_by_kind(
            "valid", lambda validator: F.when(validator(value), 1).otherwise(-1)
        ),
        vote_by_kind("personal", value.rlike) - vote_by_kind("impersonal", value.rlike),
        vote_by_kind("cues", is_preceded_by),
        -(is_preceded_by(_any_of(COUNTER_CUES)) | is_embedded).cast("int"),
    )


def span_features(match: Column) -> Column:
    """Return a 0/1 flag for each of ``SPAN_FEATURES``, the classifier inputs no labeler uses."""
    return F.array(
        match["before"].rlike(r"[\"']\z"),
        match["before"].rlike(r"[:=]\W*\z"),
        match["before"].rlike(r"(?:^|[.!?] |\n)\z"),
        F.length(match["value"]) > 24,
    ).cast("array<int>")
