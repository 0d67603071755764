"""Generate synthetic training examples for the PII tagger from unannotated corpora.

A corpus passage is first labelled with the validated patterns. Synthetic entities are then inserted: once after a cue
such as "Dear" or "Tel:", and optionally again without one. Hard negatives, which look the same but never follow such a
cue, are also inserted and left unlabelled. Only the skip edges can tell the two apart, which is how their potentials
are learned.
"""

import random
import re
import string

from tallyhouse.llm.pii_patterns import KINDS, Span, find_validated_spans

Example = tuple[bytes, list[Span]]
"""UTF-8 text and all its PII spans, with byte offsets."""

# Cue phrases that introduce PII in English, German, French and Spanish.
_CUES = {
    "name": (
        "Mr {}|Mr. {}|Mrs {}|Mrs. {}|Ms {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|Dear Mr. {},|my name is {}|My name is {}.|"
        "Name: {}|signed by {}|Herr {}|Frau {}|mein Name ist {}|Monsieur {}|Madame {}|Señor {}|Señora {}|me llamo {}"
    ),
    "phone": "Tel: {}|Tel. {}|phone: {}|Phone {}|call {}|call me at {}|mobile {}|fax: {}|Telefon: {}|teléfono: {}",
    "card": "card number {}|card: {}|credit card {}|account number {}|Kartennummer {}|carte bancaire {}|tarjeta {}",
    "secret": 'token = "{}"|token: {}|api_key = "{}"|api_key={}|password: {}|secret = {}|Bearer {}|Passwort: {}',
}

# Phrases that introduce non-PII values with the same format.
_NEGATIVE_CUES = {
    "name": "in {}|near {}|the {} river|from {}|is {}|by {}|Welcome to {}.|Topic: {}|{}",
    "phone": "order {}|part {}|ref: {}|at {}|Price: {}|{}",
    "card": "order number {}|tracking {}|serial: {}|{}",
    "secret": 'commit {}|checksum: {}|id = "{}"|build={}|{}',
}

_PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0### #######",
    "0# ## ## ## ##",
    "###-####",
]
_CARD_FORMATS = ["################", "#### #### #### ####", "####-####-####-####"]
_ASSIGNED_SECRET = re.compile(
    rb"""(?i)(?:token|secret|password|api_key) ?[=:] ?["']?([A-Za-z0-9]{16,})"""
)


def get_cue_suffixes() -> set[tuple[str, ...]]:
    """Return the last two words (or the only word) of each PII cue phrase, lowercased."""
    phrases = (
        phrase.split("{}")[0] for cues in _CUES.values() for phrase in cues.split("|")
    )
    return {tuple(re.findall(r"\w+", phrase.lower())[-2:]) for phrase in phrases}


def make_example(passage: bytes, rng: random.Random, num_entities: int = 2) -> Example:
    """Label a passage's pattern matches and insert ``num_entities`` synthetic entities or hard negatives."""
    known_spans = sorted(find_validated_spans(passage))
    known_spans += [
        Span(match.start(1), KINDS.index("secret"), match.end(1))
        for match in _ASSIGNED_SECRET.finditer(passage)
    ]
    insert_positions = [
        0,
        *(
            space.end()
            for space in re.finditer(rb"(?<=[a-z.,])\s(?=[A-Za-z])", passage)
        ),
    ]
    mentions = [mention for _ in range(num_entities) for mention in _mentions(rng)]

    text, spans, cursor = b"", [], 0
    for position, (prefix, value, suffix, kind) in sorted(
        (rng.choice(insert_positions), mention) for mention in mentions
    ):
        spans += _moved(known_spans, cursor, position, len(text))
        text += passage[cursor:position] + prefix.encode()
        if kind:
            spans.append(
                Span(len(text), KINDS.index(kind), len(text) + len(value.encode()))
            )
        text = text + f"{value}{suffix} ".encode()
        cursor = position
    return text + passage[cursor:], spans + _moved(
        known_spans, cursor, len(passage), len(text)
    )


def _moved(spans: list[Span], start: int, end: int, new_start: int) -> list[Span]:
    shift = new_start - start
    spans_in_range = [span for span in spans if start <= span.start < end]
    return [
        span._replace(start=span.start + shift, end=span.end + shift)
        for span in spans_in_range
    ]


def _mentions(rng: random.Random) -> list[tuple[str, str, str, str]]:
    """Generate ``(prefix, value, suffix, kind)`` for each mention of one entity. Hard negatives have an empty kind."""
    kind = rng.choice(["name", *_CUES])
    is_pii = rng.random() < 0.4
    value, *variants = _generate_entity_variants(kind, rng)
    prefix, suffix = rng.choice(
        (_CUES if is_pii else _NEGATIVE_CUES)[kind].split("|")
    ).split("{}")
    if kind == "phone" and is_pii and len(value) > 10 and rng.random() < 0.3:
        prefix = ""
        value = f"+{rng.randint(1, 99)} {value}"
    if kind == "name" and not is_pii and rng.random() < 0.3:
        value = _generate_boilerplate(value, rng)
    label = kind if is_pii else ""
    # Negatives repeat slightly more often, so that the tagger never learns mention frequency as a PII signal.
    repeats = rng.choices(variants, k=rng.choice([0, 0, 1, 1, 2, 3 if is_pii else 5]))
    return [
        (prefix, value, suffix, label),
        *(("", variant, "", label) for variant in repeats),
    ]


def _generate_boilerplate(phrase: str, rng: random.Random) -> str:
    """Generate runs of capitalised words that resemble headings, menus and repeated lines.

    Edges accumulate evidence across all mentions. Without long runs like these in the training data, each repeat's
    slight bias towards the name label would add up and outweigh the missing cue.
    """
    heading = " ".join(_generate_random_word(rng) for _ in range(rng.randint(3, 9)))
    line, max_repeats = rng.choice([(phrase, 20), (heading, 3), (heading.upper(), 3)])
    return rng.choice([" ", ", ", " | ", "\n", ".\n"]).join(
        [line] * rng.randint(1, max_repeats)
    )


def _generate_random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "éü", k=rng.randint(3, 11))
    ).title()


def _generate_entity_variants(kind: str, rng: random.Random) -> list[str]:
    """Return a synthetic value, followed by the variants that later mentions may use."""
    if kind == "name":
        parts = [
            _generate_random_word(rng)
            for _ in range(*rng.choices([1, 2, 3, 4], [8, 9, 2, 1]))
        ]
        full_name = " ".join(parts)
        return [full_name, full_name, parts[-1], parts[-1], parts[-1].upper()]
    if kind == "secret":
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        return [
            "".join(rng.choices(alphabet, k=rng.choice([16, 20, 24, 32, 40, 64])))
        ] * 2
    template = rng.choice(_PHONE_FORMATS if kind == "phone" else _CARD_FORMATS)
    value = re.sub("#", lambda _: rng.choice(string.digits), template)
    return [
        value,
        value,
        value[-8:] if template.endswith(" ###-####") else value.replace("-", ""),
    ]
