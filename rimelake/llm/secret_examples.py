"""Synthetic labelled findings to bootstrap a secret scanner before any scan has been reviewed.

All credentials are randomly generated and grant no access.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator, Sequence

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
BASE64 = LETTERS_AND_DIGITS + "+/"
HEX = "0123456789abcdef"
# Provider token formats as (prefix, body alphabet, body length).
ISSUED_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", LETTERS_AND_DIGITS + "_-", 35),
    ("ghp_", LETTERS_AND_DIGITS, 36),
    ("glpat-", LETTERS_AND_DIGITS, 20),
    ("xoxb-", string.digits * 6 + LETTERS_AND_DIGITS + "--", 48),
    ("sk_live_", LETTERS_AND_DIGITS, 24),
    ("sk-", LETTERS_AND_DIGITS, 48),
)
# Config keys that hold credentials, and keys that hold non-sensitive random strings.
SECRET_NAMES = (
    "token api_key apiKey secret client_secret access_token password db_passwd".split()
)
NON_SECRET_NAMES = (
    "commit sha256 md5 checksum etag request_id uuid cache_key public_key".split()
)
PASSWORD_NAMES = "password passwd passphrase pwd db_password adminPassword".split()
LABEL_NAMES = "key token sort_key cache_key".split()
ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = '", "'"),
)
PLACEHOLDERS = (
    "your_{}_here",
    "<insert-{}>",
    "${{{}}}",
    "{{{{{}}}}}",
    "example-{}-123",
    "dummy_{}",
    "settings.{}",
    "get_{}()",
    "os.environ[",
    "changeme",
    "[REDACTED]",
)
LITERALS = (
    "true false None null nil str string 0 1 42 -1 { [ ( | = > - ... *** x".split()
)
PROMPTS = (
    "Enter your {}",
    "{} is required",
    "Wrong {}, try again",
    " + {} + ",
    "New {}",
)
FILLERS = ("X", "x", "0", "*", "1234567890", "EXAMPLE", "abcdefgh")
SETTINGS_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "app/settings.py",
)
EXAMPLE_PATHS = (
    "README.md",
    "docs/tutorial.html",
    "tests/user.json",
    "examples/client.py",
)
OTHER_PATHS = ("", "crawl", "forum/thread", "src/main.js")


def generate_synthetic_findings(
    words: Sequence[str], count: int = 4000, seed: int = 0
) -> Iterator[tuple[str, str, str, str, bool]]:
    """Yield (value, before, after, path, is_secret) tuples with context padded from ``words``."""
    generator = _FindingGenerator(random.Random(seed), words)
    for index in range(count):
        is_secret = index % 2 == 0
        before, value, after = (
            generator.secret() if is_secret else generator.false_alarm()
        )
        before = f"{generator.prose()} {before}"
        after = f"{after} {generator.prose()}"
        if generator.random.random() < 0.1:
            before, after = before.upper(), after.upper()
        likely_paths = SETTINGS_PATHS if is_secret else EXAMPLE_PATHS
        path = generator.random.choice(
            OTHER_PATHS * 4 + likely_paths + SETTINGS_PATHS + EXAMPLE_PATHS
        )
        yield value, before, after, path, is_secret


class _FindingGenerator:
    def __init__(self, source: random.Random, words: Sequence[str]) -> None:
        self.random, self.words = source, words

    def secret(self) -> tuple[str, str, str]:
        """Generate (before, value, after) for a credential."""
        match self.random.randrange(13):
            case 0 | 1:
                prefix, alphabet, length = self.random.choice(ISSUED_TOKEN_FORMATS)
                return self._anywhere(prefix + self._draw(alphabet, length, length))
            case 2:
                body = self._draw(BASE64, 60, 600)
                return (
                    "",
                    f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----",
                    "",
                )
            case 3:
                return (
                    f"postgres://{self.random.choice(self.words)}:",
                    self._password(),
                    "@db/main",
                )
            case 4:
                parts = (
                    self._draw(LETTERS_AND_DIGITS + "_-", 20, 80) for _ in range(3)
                )
                if self.random.random() < 0.5:
                    return self._anywhere("eyJ" + ".".join(parts))
                before = self.random.choice(("Authorization: Bearer ", "the key is "))
                return before, self._token(), ""
            case 5:
                return self._assigned(SECRET_NAMES, self._password())
            case 6:
                return self._assigned(PASSWORD_NAMES, self._short_password())
            case 7:
                return self._quoted(PASSWORD_NAMES, self._phrase())
            case 8:
                parts = self._password(), self._draw(LETTERS_AND_DIGITS, 1, 8)
                value = self.random.choice(",; ").join(self.random.sample(parts, 2))
                return self._quoted(SECRET_NAMES + PASSWORD_NAMES, value)
        return self._assigned(SECRET_NAMES, self._token())

    def false_alarm(self) -> tuple[str, str, str]:
        """Generate (before, value, after) for a false positive of the detection rules."""
        match self.random.randrange(13):
            case 0 | 1:
                return self._assigned(NON_SECRET_NAMES, self._token())
            case 2:
                left_context = self.random.choice(
                    ("", "commit ", "revision ", "/files/")
                )
                return left_context, self._token(), ""
            case 3:
                prefix, _, length = self.random.choice(
                    (*ISSUED_TOKEN_FORMATS, *[("", "", 24)] * 4)
                )
                filler = self.random.choice(FILLERS)
                return self._anywhere(prefix + (filler * length)[:length])
            case 4 | 5:
                value = self.random.choice(PLACEHOLDERS).format(
                    self.random.choice(SECRET_NAMES)
                )
                if self.random.random() < 0.2:
                    return (
                        "postgres://user:",
                        self.random.choice((value, "password")),
                        "@db/main",
                    )
                return self._assigned(
                    SECRET_NAMES, self.random.choice((value, value.upper()))
                )
            case 6:
                return self._assigned(SECRET_NAMES, self._compound(8))
            case 7:
                value = self.random.choice(self.random.choice((LITERALS, self.words)))
                name = self.random.choice(SECRET_NAMES + PASSWORD_NAMES + LABEL_NAMES)
                return name + self.random.choice((": ", " = ", "=")), value, ""
            case 8:
                return self._quoted(LABEL_NAMES, self._phrase())
            case 9:
                prompt = self.random.choice(PROMPTS).format(
                    self.random.choice(PASSWORD_NAMES)
                )
                before, _, after = self._quoted(PASSWORD_NAMES, prompt)
                # The first word within the quotes is a candidate too.
                value = self.random.choice((prompt, prompt.partition(" ")[0] or prompt))
                return before, value, prompt.removeprefix(value) + after
        return "", self._compound(20), ""

    def prose(self) -> str:
        return " ".join(self.random.choices(self.words, k=self.random.randrange(5)))

    def _anywhere(self, value: str) -> tuple[str, str, str]:
        return self.random.choice(
            (("", value, ""), self._assigned(SECRET_NAMES, value))
        )

    def _assigned(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        prefix, suffix = self.random.choice(ASSIGNMENT_TEMPLATES)
        return prefix.format(self.random.choice(names)), value, suffix

    def _quoted(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        prefix, suffix = self.random.choice(
            [pair for pair in ASSIGNMENT_TEMPLATES if pair[1]]
        )
        return prefix.format(self.random.choice(names)), value, suffix

    def _token(self) -> str:
        if self.random.random() < 0.1:
            return str(uuid.UUID(int=self.random.getrandbits(128), version=4))
        alphabet = self.random.choice((HEX, HEX.upper(), LETTERS_AND_DIGITS, BASE64))
        return self._draw(alphabet, 20, 64)

    def _password(self) -> str:
        return self._draw(LETTERS_AND_DIGITS + string.digits + "!#%&*_-", 8, 20)

    def _short_password(self) -> str:
        word_with_digits = self.random.choice(self.words) + self._draw(
            string.digits, 1, 4
        )
        return self.random.choice(
            (word_with_digits, self._password()[: self.random.randint(4, 7)])
        )

    def _phrase(self) -> str:
        """Generate a short phrase from dictionary words and random letter strings."""
        words = self.random.choices(self.words, k=4)
        words += [self._draw(string.ascii_lowercase, 3, 8) for _ in range(4)]
        return " ".join(self.random.sample(words, self.random.randint(1, 6)))

    def _compound(self, min_length: int) -> str:
        """Generate an identifier, path or compound word of at least ``min_length`` characters."""
        separator = self.random.choice(("", "", "_", "-", "/"))
        parts = []
        apply_case = self.random.choice(
            (str.lower, str.lower, str.capitalize, str.upper)
        )
        while len(separator.join(parts)) < min_length:
            parts.append(apply_case(self.random.choice(self.words)))
        return separator.join(parts)

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )
