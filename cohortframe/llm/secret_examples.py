"""Synthetic training data for the secret tagger. All credentials are randomly generated."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from random import Random

# A text as a list of (segment, is_secret) pairs.
Example = list[tuple[str, bool]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_BASE64_URL = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# Config keys that hold credentials, followed by keys that do not.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase db_password secret client_secret secret_key token auth_token access_token "
    "refresh_token api_key apiKey x-api-key access_key aws_secret_access_key private_key credentials auth"
).split()
_NON_SECRET_NAMES = (
    "name host url user email version timeout path id request_id commit checksum sha256 etag region model class "
    "created_at color port image"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "{} = '|'",
    "export {}=|",
    "--{} |",
    "{} => '|';",
    "{} = |",
)
_ARGUMENT_TEMPLATES = ("open({}='|')", 'run(host, {}="|", retries=3)', "{{'{}': '|'}}")
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "${TOKEN}",
    "<your-key>",
    "os.environ[name]",
    "[REDACTED]",
    "********",
    "required",
)
_IDENTIFIER_TERMS = (
    "get set user index max page data file item build test cache client reader config value time utf8 v2 x86"
).split()
_CODE_CUE_WORDS = "key keys token password passed auth secret".split()
# Source code templates. Slots: <N> identifier, <V> value, <H> hex digits, <R> horizontal rule, <W> word,
# <M> punctuation, <P> regex or format string.
_CODE_LINE_TEMPLATES = r"""<N> = <N>.<N>(<N>, <V>)
<N> = <N>(<N>=<N>, <N>='<V>')
self.<N> = <N>
<N> = <N>[<N>] + <N> // <V>
<N>, <N> = <N>()
def <N>(self, <N>, <N>=None, *, <N>=<V>):
class <N>(<N>.<N>):
if <N> == '<V>' or <N> != <N>:
elif <N>[:<V>] >= <N> and not <N>:
for <N>, <N> in sorted(<N>, key=<N>):
return <N> << <V> | <N> & 0x<H>
raise <N>("<N> <N> <N>: %r" % <N>)
from <N>.<N> import <N>, <N>
<N> <N>(<N> *<N>) { return <N>-><N>; }
('<N>', '<N>', "<V>"),
"<N>": <N>,
<N> += b'\x<H>\x<H><N>\r\n'
<N>(r'<P>', "<P>")
# <N> <N> the <N> (<N>), see <V>.
<N>: the <N> of a <N> <N>, e.g. "<N>=<N>"
>>> <N>.<N>('<V>')
# If <N> is <W>, the `<N>` <W> is <W>. <W> ``<N>``!
<N>.<N>("<M>", '<M>') <M> <N> <M> <V>
"<M>",
<<W> <N>="<W>"><W> &<W>; <W></<W>>
<W><M> <W><M> <W> <M><W> <W>.<M>
'<W>_<W>.<N>': '<N>.<N>@<W>',
# <R>
<R> <R>
<R>""".splitlines()
_PATTERN_FRAGMENTS = r"[a-zA-Z0-9_] [0-9A-Fa-f]{2} \s* \d+ (?P<name> (?: ) ^ $ | = .* %s %02d %Y-%m-%d {!r} {0:>8}".split()


def _run(
    random: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        random.choices(alphabet, k=random.randint(min_length, max_length or min_length))
    )


def _generate_word(random: Random) -> str:
    return random.choice((str.lower, str.title))(
        _run(random, string.ascii_lowercase, 5, 9)
    )


def _generate_issued_token(random: Random) -> str:
    """Generate a provider-issued token that is recognizable from its format alone."""
    generators: Sequence[Callable[[], str]] = (
        lambda: random.choice(("ghp_", "gho_", "glpat-", "npm_", "hf_"))
        + _run(random, _ALPHANUMERIC, 20, 40),
        lambda: random.choice(("sk_live_", "sk_test_", "sk-"))
        + _run(random, _ALPHANUMERIC, 24, 48),
        lambda: random.choice(("AKIA", "ASIA"))
        + _run(random, string.ascii_uppercase + string.digits, 16),
        lambda: "AIza" + _run(random, _BASE64_URL, 35),
        lambda: f"xox{random.choice('bp')}-{_run(random, string.digits, 10, 13)}-{_run(random, _ALPHANUMERIC, 24)}",
        lambda: ".".join(
            prefix + _run(random, _BASE64_URL, 20, 70) for prefix in ("eyJ", "eyJ", "")
        ),
    )
    return random.choice(generators)()


def _generate_credential(random: Random) -> str:
    """Generate a credential that usually needs context to be distinguished from other random strings."""
    generators: Sequence[Callable[[], str]] = (
        lambda: _generate_issued_token(random),
        lambda: _run(random, _HEX, 16, 64),
        lambda: _run(random, _ALPHANUMERIC, 8, 20),
        lambda: _run(random, _ALPHANUMERIC, 8, 40),
        lambda: _run(random, _BASE64, 22, 60) + "=" * random.randrange(3),
        lambda: random.choice("!@#$%&*").join(
            _run(random, _ALPHANUMERIC, 4, 8) for _ in range(random.randint(2, 3))
        ),
        lambda: _generate_word(random) + _run(random, string.digits, 1, 4),
    )
    return random.choice(generators)()


def _generate_hard_negative(random: Random) -> str:
    """Generate a non-secret value that could be mistaken for a credential, such as a UUID, hash or URL."""
    terms = random.choices(_IDENTIFIER_TERMS, k=random.randint(2, 5))
    numbers = [str(random.randrange(256)) for _ in range(4)]
    return random.choice(
        (
            "-".join(_run(random, _HEX, length) for length in (8, 4, 4, 4, 12)),
            _run(random, _HEX, random.choice((7, 32, 40, 64))),
            f"{terms[0]}.{numbers[0]}@{terms[1]}{random.randrange(10)}.example.com",
            f"https://example.org/{'/'.join(terms)}?page={numbers[0]}",
            ".".join(numbers[: random.randint(2, 4)]),
            f"+1 ({_run(random, string.digits, 3)}) {_run(random, string.digits, 3)}-{_run(random, string.digits, 4)}",
            f"20{random.randint(10, 29)}-0{random.randint(1, 9)}-{random.randint(10, 28)}"
            f"T10:{random.randint(10, 59)}:00Z",
            _run(random, string.digits, 2, 18),
            random.choice("_-/").join(terms),
            "_".join(terms).upper(),
            "".join(map(str.title, terms)),
            terms[0],
        )
    )


def _generate_pseudoword(random: Random) -> str:
    syllables = (
        _run(random, "bcdfghklmnprstvw", 1, 2) + random.choice("aeiou")
        for _ in range(5)
    )
    return "".join(syllables)[random.randrange(2) :][: random.randint(2, 9)]


def _generate_identifier(random: Random) -> str:
    """Generate an identifier from words, abbreviations and digits, using a random naming convention."""

    def generate_part() -> str:
        abbreviation = _run(random, string.ascii_lowercase, 1, 4)
        return random.choice(
            (
                random.choice(_IDENTIFIER_TERMS),
                random.choice(_CODE_CUE_WORDS),
                _generate_pseudoword(random),
                abbreviation,
            )
        )

    words = [generate_part() for _ in range(random.choice((1, 1, 2, 2, 3, 4, 6)))]
    if random.random() < 0.4:
        words[random.randrange(len(words))] += _run(
            random, string.digits, 1, random.choice((2, 2, 5))
        )
    styles: Sequence[Callable[[], str]] = (
        lambda: random.choice(("_", "_", "-", "")).join(words),
        lambda: random.choice(("_", "-", "")).join(words).upper(),
        lambda: words[0] + "".join(map(str.title, words[1:])),
        lambda: random.choice(["", "", *"_-/"]).join(
            random.choice((str.title, str.upper))(word) for word in words
        ),
    )
    return (
        "_" * random.choice((0, 0, 0, 0, 1, 2))
        + random.choices(styles, weights=(4, 2, 1, 3))[0]()
    )


def _generate_code_line(random: Random) -> str:
    """Generate a line of code that contains no credential but may mention keys, tokens or passwords."""
    slot_generators = {
        "N": lambda: _generate_identifier(random),
        "V": lambda: random.choice(
            (
                _generate_identifier(random),
                _generate_hard_negative(random),
                _run(random, string.digits, 1, 5),
            )
        ),
        "H": lambda: random.choice((str.lower, str.upper))(
            _run(random, _HEX, random.choice((2, 2, 4, 8)))
        ),
        "R": lambda: random.choice("=====-~*#_") * random.randint(2, 72),
        "W": lambda: random.choice(
            (_generate_word(random), _run(random, string.ascii_lowercase, 1, 4))
        ),
        "M": lambda: random.choice(
            (
                random.choice(string.punctuation) * 3,
                _run(random, string.punctuation, 1, 2),
            )
        ),
        "P": lambda: "".join(
            random.choices(_PATTERN_FRAGMENTS, k=random.randint(2, 10))
        ),
    }
    line = re.sub(
        "<([A-Z])>",
        lambda match: slot_generators[match[1]](),
        random.choice(_CODE_LINE_TEMPLATES),
    )
    return "    " * random.randrange(4) + line


def _generate_assignment(
    random: Random, names: Sequence[str], value: str, is_secret: bool
) -> Example:
    name = random.choice((str, str, str.upper, str.title))(random.choice(names))
    prefix, suffix = (
        random.choice(_ASSIGNMENT_TEMPLATES + _ARGUMENT_TEMPLATES)
        .format(name)
        .split("|")
    )
    return [(prefix, False), (value, is_secret), (suffix, False)]


def _generate_leak(random: Random) -> Example:
    pem_label = random.choice(("RSA ", "EC ", "OPENSSH ", "")) + "PRIVATE KEY-----"
    key_lines = [
        *(_run(random, _BASE64, 64) for _ in range(random.randint(1, 5))),
        _run(random, _BASE64, 8, 60),
    ]
    scheme = random.choice(("postgres", "mysql", "https", "redis"))
    user = random.choice(_IDENTIFIER_TERMS)
    prefix, secret, suffix = random.choice(
        (
            ("", _generate_issued_token(random), ""),
            ("", _generate_issued_token(random), ""),
            (
                f"Authorization: {random.choice(('Bearer', 'Basic'))} ",
                _generate_credential(random),
                "",
            ),
            (
                f"{scheme}://{user}:",
                _run(random, _ALPHANUMERIC, 8, 24),
                f"@{random.choice(_IDENTIFIER_TERMS)}.example.com/{user}",
            ),
            (
                f"{random.choice(('my', 'the'))} {random.choice(('password', 'key', 'token'))} is ",
                _generate_credential(random),
                "",
            ),
            (
                f"-----BEGIN {pem_label}\n",
                "\n".join(key_lines) + "=" * random.randrange(3),
                f"\n-----END {pem_label}",
            ),
        )
    )
    return [(prefix, False), (secret, True), (suffix, False)]


def _generate_statement(random: Random) -> Example:
    generators: Sequence[Callable[[], Example]] = (
        lambda: _generate_assignment(
            random, _SECRET_NAMES, _generate_credential(random), True
        ),
        lambda: _generate_leak(random),
        lambda: _generate_assignment(
            random, _NON_SECRET_NAMES, _generate_hard_negative(random), False
        ),
        lambda: [
            (
                random.choice(
                    (
                        _generate_hard_negative,
                        _generate_hard_negative,
                        _generate_identifier,
                        _generate_code_line,
                    )
                )(random),
                False,
            )
        ],
        lambda: _generate_assignment(
            random, _SECRET_NAMES, random.choice(_PLACEHOLDERS), False
        ),
        lambda: [
            (
                f"the {random.choice(('password', 'key', 'token', 'secret'))}{random.choice((' is', ''))}",
                False,
            )
        ],
    )
    return random.choices(generators, weights=(6, 5, 3, 6, 1, 1))[0]()


def generate_training_examples(
    prose: Sequence[str], n_examples: int, seed: int
) -> Iterator[Example]:
    """Yield labeled config snippets, code and ``prose`` excerpts with injected credentials and hard negatives."""
    random = Random(seed)
    tokenized_texts = [text.split(" ") for text in prose] or [_IDENTIFIER_TERMS]
    for _ in range(n_examples):
        if (draw := random.random()) < 0.25:
            parts, separator = [
                _generate_statement(random) for _ in range(random.randint(1, 8))
            ], "\n"
        elif draw < 0.5:
            parts, separator = [
                [(_generate_code_line(random), False)]
                for _ in range(random.randint(2, 20))
            ], "\n"
            parts.insert(random.randint(0, len(parts)), _generate_statement(random))
        else:
            words = random.choice(tokenized_texts)
            start = random.randrange(len(words))
            parts, separator = [
                [(word, False)]
                for word in words[start : start + random.choice((4, 15, 40, 200))]
            ], " "
            for _ in range(random.randrange(4)):
                parts.insert(random.randint(0, len(parts)), _generate_statement(random))
        yield [segment for part in parts for segment in (*part, (separator, False))]
