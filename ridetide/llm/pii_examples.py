"""Generate labelled training data for the PII CRF by injecting synthetic values into ordinary documents.

Each value appears once in a context phrase and is repeated elsewhere without one. Non-PII values in the same
formats are injected as hard negatives, so the model must rely on the phrase and the links between mentions.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

from ridetide.llm.pii_patterns import passes_luhn

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Hans
    James Jane Jean Jennifer John José Juan Julia Klaus Laura Linda Lisa Luis Maria Marie Mary Michael Paul Peter
    Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William
""".split()

# Each entry is (label, value type, context phrases).
PHRASE_TEMPLATES = (
    (
        "name",
        "name",
        (
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "Regards, {}",
            "Name: {}",
        ),
    ),
    (
        "name",
        "name",
        (
            "my name is {}",
            "contact {}",
            "signed by {}",
            "patient {}",
            "Author: {}",
            "ich heiße {}",
        ),
    ),
    (
        "name",
        "name",
        (
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
            "Señor {}",
            "Señora {}",
            "me llamo {}",
        ),
    ),
    ("name", "known name", ("{}",)),
    ("name", "known name", ("{} said", "by {}", "with {}", "\n{}")),
    (
        "secret",
        "key",
        (
            'token = "{}"',
            "password: {}",
            "api_key={}",
            "secret: {}",
            "Bearer {}",
            "password is {}",
        ),
    ),
    (
        "phone",
        "number",
        ("phone: {}", "Tel. {}", "call {}", "fax {}", "mobile {}", "phone number {}"),
    ),
    (
        "id",
        "number",
        ("SSN {}", "passport {}", "account number {}", "IBAN {}", "security number {}"),
    ),
    ("email", "email", ("{}",)),
    ("ip", "ip", ("{}",)),
    ("card", "card", ("{}",)),
    ("phone", "international", ("{}",)),
    (
        "none",
        "name",
        (
            "{}",
            "\n{}",
            "the {}",
            "in {}",
            "it is {}",
            "made by {}",
            "under the {}",
            "near {},",
        ),
    ),
    (
        "none",
        "name",
        ("{}", "with {}", "of {}", "Title: {}", "see {}.", "die {}", "la {}", "and {}"),
    ),
    (
        "none",
        "key",
        ("{}", "commit {}", "checksum: {}", 'build = "{}"', "version={}", "it is {}"),
    ),
    (
        "none",
        "number",
        ("{}", "order {}", "ISBN {}", "part number {}", "total: {}", "No. {}"),
    ),
    ("secret", "letters", ("password: {}", "secret: {}", "api_key={}", "password={}")),
    (
        "none",
        "word",
        (
            "the password {}",
            "password is {}",
            "a secret {}",
            "the token {}",
            "call {}",
            "contact {}",
        ),
    ),
)

# Prefixes that precede a PII value. Known names are excluded because they need no context cue.
CONTEXT_PREFIXES = sorted(
    phrase.split("{}")[0]
    for label, value_type, phrases in PHRASE_TEMPLATES
    for phrase in phrases
    if label != "none" and value_type != "known name" and phrase != "{}"
)

# Code point ranges for Hebrew, Arabic, Devanagari, Chinese and Korean letters.
_CASELESS_SCRIPT_RANGES = (
    range(0x5D0, 0x5EB),
    range(0x628, 0x63B),
    range(0x915, 0x93A),
    range(0x4E00, 0x9FA6),
    range(0xAC00, 0xD7A4),
)


def inject_synthetic_pii(
    base_text: str, rng: Random, values: int = 4
) -> tuple[bytes, list[tuple[str, int, int]]]:
    """Insert synthetic values between words and return the text with its ``(label, start, end)`` PII byte spans.

    Long numbers and keys already in ``base_text`` are dropped because they are unlabelled and may be real PII.
    """
    safe_words = (
        word
        for word in base_text.split(" ")
        if len(word) < 8 or set(digits).isdisjoint(word)
    )
    parts = [(word, "", "", "none") for word in safe_words]
    for label, value_type, phrases in rng.choices(PHRASE_TEMPLATES, k=values):
        is_caseless = (label, value_type) == ("name", "name") and rng.random() < 0.2
        value = _generate_value("caseless" if is_caseless else value_type, rng)
        prefix, suffix = rng.choice(phrases).split("{}")
        punctuation = rng.choices(["", "", ".", ","], k=rng.randrange(4))
        repeats = [
            ("", _generate_variant(value, value_type, rng), mark)
            for mark in punctuation
        ]
        for mention in (prefix, value, suffix), *repeats:
            parts.insert(rng.randint(0, len(parts)), (*mention, label))

    text, spans = bytearray(), []
    for prefix, value, suffix, label in parts:
        text += prefix.encode()
        if label != "none":
            spans.append((label, len(text), len(text) + len(value.encode())))
        text += f"{value}{suffix} ".encode()
    return bytes(text), spans


def generate_filler_text(rng: Random) -> str:
    """Generate sentences of random words to use as base text when the corpus has too few documents."""
    sentences = (
        " ".join(_word(rng) for _ in range(rng.randint(3, 14))) for _ in range(12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def _word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfghklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _generate_digit_groups(rng: Random, *group_sizes: int) -> str:
    return "-".join("".join(rng.choices(digits, k=size)) for size in group_sizes)


def _generate_value(value_type: str, rng: Random) -> str:
    match value_type:
        case "name":
            return " ".join(_word(rng).title() for _ in range(rng.choice((1, 2, 2, 3))))
        case "known name":
            return f"{rng.choice(GIVEN_NAMES)} {_word(rng).title()}"
        case "caseless":
            return "".join(
                map(
                    chr,
                    rng.choices(
                        rng.choice(_CASELESS_SCRIPT_RANGES), k=rng.randint(2, 5)
                    ),
                )
            )
        case "word":
            return (
                _generate_value("caseless", rng) if rng.random() < 0.2 else _word(rng)
            )
        case "letters":
            return _word(rng) + rng.choice((str.title, str.lower))(_word(rng))
        case "key":
            alphabet = digits + rng.choice(("abcdef", ascii_letters, ascii_uppercase))
            return "".join(
                rng.choices(alphabet, k=rng.choice((7, 11, 19, 31, 39)))
            ) + rng.choice(digits)
        case "number":
            return _generate_digit_groups(
                rng, *rng.choice(((3, 3, 4), (3, 4), (3, 2, 4), (9,), (4, 6), (16,)))
            )
        case "email":
            return f"{_word(rng)}.{_word(rng)}@{_word(rng)}.example"
        case "ip":
            return ".".join(str(rng.randrange(256)) for _ in range(4))
        case "international":
            return f"+{rng.randint(1, 49)} ({_generate_digit_groups(rng, 3)}) {_generate_digit_groups(rng, 3, 4)}"
    payload = _generate_digit_groups(rng, 15)
    return next(
        payload + check_digit
        for check_digit in digits
        if passes_luhn((payload + check_digit).encode())
    )


def _generate_variant(value: str, value_type: str, rng: Random) -> str:
    """Return a repeat mention of ``value``: unchanged, shortened, or with different casing or separators."""
    match value_type:
        case "name" | "known name":
            first, last = value.split()[0], value.split()[-1]
            return rng.choice((value, value, first, last, value.upper(), last.lower()))
        case "number" | "international":
            return value.split()[-1].replace("-", rng.choice(("-", ".", "")))
        case "ip":
            return value.replace(".", rng.choice(".-"))
        case "card":
            return rng.choice(".-").join(
                value[i : i + 4] for i in range(0, len(value), 4)
            )
    return value
