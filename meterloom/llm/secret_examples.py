"""Synthetic labelled findings for training a secret scanner before reviewed findings exist.

All credentials are randomly generated in publicly documented formats. None is real.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.tables import create_small_dataframe

FINDING_SCHEMA = "path string, text string, start bigint, end bigint, is_secret boolean"

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Fallback vocabulary for corpora with very few words.
_PLAIN_WORDS = (
    "user account service request handler default value local client manager".split()
)

# Templates for the text around a value. The section sign is the placeholder for the value.
_QUOTED_PASSWORD_TEMPLATES = ('password = "§"', "DB_PASSWORD='§'", '"passphrase": "§",')
_PASSWORD_TEMPLATES = (
    *_QUOTED_PASSWORD_TEMPLATES,
    "password=§",
    "passwd: §",
    "SMTP_PASS=§",
    "postgres://admin:§@db.invalid/main",
)
_ASSIGNMENT_TEMPLATES = (
    *_PASSWORD_TEMPLATES,
    'token = "§"',
    "access_token=§",
    '"api_key": "§",',
    "SECRET_KEY=§",
    "client_secret: §",
)
_LOOKUP_KEY_TEMPLATES = (
    'cache_key = "§"',
    "sortKey: §",
    '"partition_key": "§",',
    "key=§",
    'key: "§"',
)
_KEYWORD_TEMPLATES = ("Authorization: Bearer §", "use the key §", "my token is §")
_BENIGN_TEMPLATES = (
    "commit §",
    "revision §",
    "sha256:§",
    'checksum = "§"',
    "md5 §",
    "request id §",
    'ETag: "§"',
    "§ (checksum)",
)
_BARE_TEMPLATES = ("§", "§.", "(§)", '"§"')

_PLACEHOLDERS = (
    "changeme",
    "<password>",
    "********",
    "xxxxxxxxxxxxxxxx",
    "REDACTED",
    "undefined",
)

_UI_MESSAGES = (
    "Enter your password",
    "The password § is wrong",
    "§ your password?",
    "New password",
)

# Leetspeak substitutions commonly used in passwords.
_LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}

_CONFIG_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "home/credentials",
)
_SAMPLE_PATHS = ("tests/fixtures/data.json", "package-lock.json", "docs/example.md")
_OTHER_PATHS = ("", "", "web", "forum/thread.html", "src/main.py", "notes.txt")


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Iterable[str],
    n_findings: int = 6_000,
    seed: int = 42,
) -> DataFrame:
    """Generate a balanced set of secrets and false positives, surrounded by corpus words."""
    generator = _ExampleGenerator(seed, sorted({*dictionary, *_PLAIN_WORDS}))
    return create_small_dataframe(
        spark,
        [generator.finding(i % 2 == 0) for i in range(n_findings)],
        FINDING_SCHEMA,
    )


class _ExampleGenerator:
    def __init__(self, seed: int, words: list[str]):
        self._random = random.Random(seed)
        self._words = words

    def finding(self, is_secret: bool) -> dict:
        choice = self._random.choice
        if is_secret:
            factories = (
                [self._vendor_key] * 4 + [self._named_key] * 4 + [self._password] * 2
            )
            factory = choice(
                [*factories, self._passphrase, self._passphrase, self._private_key]
            )
        else:
            factories = [
                self._digest,
                self._encoded_data,
                self._long_name,
                self._placeholder,
            ] * 2
            factory = choice([*factories, self._lookup_key, self._message])
        value, templates, paths = factory()
        prefix, suffix = choice(templates).split("§")
        prefix = f"{self._phrase(' ', 20)} {prefix}"
        suffix = f"{suffix} {self._phrase(' ', 20)}"
        return {
            "path": choice(paths + _OTHER_PATHS),
            "text": prefix + value + suffix,
            "start": len(prefix),
            "end": len(prefix + value),
            "is_secret": is_secret,
        }

    def _vendor_key(self):
        prefix, alphabet, length = self._random.choice(
            [
                ("AKIA", _BASE32, 16),
                ("ASIA", string.ascii_uppercase, 16),
                ("ghp_", _BASE62, 36),
                ("xoxb-", _BASE62 + "-", 48),
                ("sk_live_", _BASE62, 24),
                ("AIza", _BASE62 + "_-", 35),
                ("eyJ", _BASE62 + ".", 120),
            ]
        )
        value = prefix + self._string(alphabet, length)
        return (
            value,
            _ASSIGNMENT_TEMPLATES + _KEYWORD_TEMPLATES + _BARE_TEMPLATES * 6,
            _CONFIG_PATHS + _SAMPLE_PATHS,
        )

    def _named_key(self):
        alphabet = self._random.choice(
            [_HEX, _HEX.upper(), _BASE62, _BASE62 + "+/!#$%*"]
        )
        length = self._random.randint(8, 64)
        punctuation = self._string("!#$%*.", self._random.choice([0, 0, 3]))
        value = self._string(alphabet, length) + punctuation
        return (
            value,
            _ASSIGNMENT_TEMPLATES + _KEYWORD_TEMPLATES * (length >= 20),
            _CONFIG_PATHS,
        )

    def _password(self):
        choice = self._random.choice
        word = choice([str.lower, str.title])(
            self._phrase(" ", choice([5, 6, 9]))
        ).replace(" ", "")
        if choice([True, False]):
            word = "".join(
                choice(letter + _LEET_SUBSTITUTIONS.get(letter, "")) for letter in word
            )
        digits, symbols = self._string(string.digits, choice([1, 2, 4])), self._string(
            "!#$%&*?@", 2
        )
        value = word + choice(["", "", symbols[0]]) + digits + choice(["", symbols[1]])
        return (
            choice([value, value, self._string(_BASE62, len(value))]),
            _PASSWORD_TEMPLATES,
            _CONFIG_PATHS,
        )

    def _passphrase(self):
        """Generate a passphrase, which is not necessarily in the language of the corpus."""
        choice = self._random.choice
        pseudowords = [
            self._string(string.ascii_lowercase + "aeiou" * 2, n) for n in range(3, 9)
        ]
        words = self._random.choices(
            choice([self._words, _PLAIN_WORDS, pseudowords]), k=choice([3, 4, 5])
        )
        return " ".join(words), _QUOTED_PASSWORD_TEMPLATES, _CONFIG_PATHS

    def _private_key(self):
        body = "\n".join(
            self._string(_BASE62 + "+/", 64) for _ in range(self._random.randint(1, 6))
        )
        label = self._random.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        return (
            f"-----BEGIN {label}-----\n{body}\n-----END {label}-----",
            _BARE_TEMPLATES,
            _CONFIG_PATHS,
        )

    def _digest(self):
        values = [
            self._string(_HEX, self._random.choice([32, 40, 64])),
            str(uuid.UUID(int=self._random.getrandbits(128))),
            self._string(string.digits, self._random.randint(20, 30)),
        ]
        return (
            self._random.choices(values, [4, 2, 1])[0],
            _BENIGN_TEMPLATES + _BARE_TEMPLATES,
            _SAMPLE_PATHS,
        )

    def _encoded_data(self):
        value = base64.b64encode(
            self._random.randbytes(self._random.randint(48, 200))
        ).decode()
        return value, ("data:image/png;base64,§", '"integrity": "§"'), _SAMPLE_PATHS

    def _long_name(self):
        case_fn = self._random.choice(
            [str.lower, str.lower, str.upper, str.capitalize, str.title]
        )
        words = case_fn(self._phrase(" ", self._random.randint(23, 40)))
        value = words.replace(" ", self._random.choice(["", "", "", "_", "-", "/"]))
        return (
            value,
            _BARE_TEMPLATES * 3 + _KEYWORD_TEMPLATES,
            _CONFIG_PATHS + _SAMPLE_PATHS,
        )

    def _lookup_key(self):
        choice = self._random.choice
        separator = choice("_-:./")
        number = self._string(string.digits, choice([1, 2, 4]))
        suffix = choice(["", f"{separator}v{number[0]}", separator + number])
        return (
            self._phrase(separator, choice([6, 10, 16])) + suffix,
            _LOOKUP_KEY_TEMPLATES,
            _CONFIG_PATHS,
        )

    def _message(self):
        value = self._random.choice(_UI_MESSAGES).replace("§", self._phrase(" ", 6))
        return value, _QUOTED_PASSWORD_TEMPLATES, _CONFIG_PATHS + _SAMPLE_PATHS

    def _placeholder(self):
        name = self._phrase("_", self._random.randint(6, 14))
        values = [
            self._random.choice(_PLACEHOLDERS),
            f"your_{name}_here",
            f"settings.{name}",
            name,
        ]
        # Variable names are not always dictionary words.
        variable = self._random.choice(
            [name, self._string(string.ascii_lowercase + "_", len(name))]
        )
        values += [
            f"${{{variable.upper()}}}",
            f"{{{{{variable}}}}}",
            f"get_{variable}()",
        ]
        return (
            self._random.choice(values),
            _ASSIGNMENT_TEMPLATES,
            _CONFIG_PATHS + _SAMPLE_PATHS,
        )

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _phrase(self, separator: str, min_length: int) -> str:
        phrase = self._random.choice(self._words)
        while len(phrase) < min_length:
            phrase += separator + self._random.choice(self._words)
        return phrase
