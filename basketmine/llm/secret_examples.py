"""Synthetic labelled findings for bootstrapping a secret scanner before triaged data is available.

All values are randomly generated; none is a real credential. Triaged rows from
:func:`basketmine.llm.secret_scan.find_candidates` can supplement or replace them.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import create_literal_table
from basketmine.llm.secret_candidates import DICTIONARY, iter_candidates

_HEX = "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits

# Credential variable names, prefixes of benign values, assignment templates, well-known provider
# key prefixes, and production and example file paths.
_SECRET_NAMES = (
    "password passwd pwd db_password DB_PASSWORD passphrase secret client_secret SECRET_KEY token "
    "access_token authToken api_key apiKey API_KEY aws_secret_access_key private_key credentials"
).split()
_BENIGN_PREFIXES = (
    "commit |revision |sha256: |md5=|checksum = |ETag: |digest |hash: |request_id=|trace id |"
    "build |integrity sha512-|cache_key = |public_key: "
).split("|")
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "{} = {}",
)
_TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- xoxb- AIza sk_live_ sk- npm_ hf_".split()
)
_PRODUCTION_PATHS = (
    "config/production.yaml",
    ".env",
    "deploy/secrets.ini",
    "src/app/settings.py",
)
_EXAMPLE_PATHS = (
    "docs/setup.md",
    "README.md",
    "tests/fixtures/login.json",
    "package.lock",
)
_OTHER_PATHS = ("", "crawl", "forum/thread", "src/main.go")


def generate_synthetic_findings(
    spark: SparkSession, n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Return labelled candidates from ``n_lines`` synthetic lines, half containing a secret."""
    rng, rows = _LineGenerator(seed), []
    for i in range(n_lines):
        is_secret = i % 2 == 0
        line = f"{rng.prose()} {rng.secret() if is_secret else rng.harmless()} {rng.prose()}"
        likely_paths, unlikely_paths = (_PRODUCTION_PATHS, _EXAMPLE_PATHS)[
            :: 1 if is_secret else -1
        ]
        path = rng.choice(2 * likely_paths + unlikely_paths + 4 * _OTHER_PATHS)
        rows += [
            (path, *candidate[1:], is_secret) for candidate in iter_candidates(line)
        ]
    columns = "path string, kind string, value string, before string, after string"
    return create_literal_table(spark, rows, f"{columns}, is_secret boolean")


class _LineGenerator(random.Random):
    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def word(self, n_syllables: int) -> str:
        onsets = [self.chars("bcdfghlmnrst", 1, 1, 2) for _ in range(n_syllables)]
        return "".join(onset + self.choice("aeiou") for onset in onsets)

    def prose(self) -> str:
        words = [self.word(self.randint(1, 3)) for _ in range(7)] + [
            self.choice(DICTIONARY)
        ]
        return " ".join(self.sample(words, self.randint(0, 6)))

    def assigned(self, value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice(_SECRET_NAMES), value
        )

    def secret(self) -> str:
        token = self.chars(self.choice([_HEX, _ALNUM, _ALNUM + "+/"]), *range(12, 66))
        password = self.chars(
            self.choice([_HEX, _ALNUM, _ALNUM + "!#%*+-_"]), *range(8, 24)
        )
        weak_password = (
            f"{self.word(3).title()}{self.randint(1, 9999)}{self.chars('!#*', 0, 1)}"
        )
        key = self.choice(_TOKEN_PREFIXES) + self.chars(_ALNUM, 24, 35, 36, 48)
        key_id = "AKIA" + self.chars(
            self.choice([_UPPERCASE_ALPHANUMERIC, string.ascii_uppercase]), 16
        )
        jwt = "eyJ" + ".".join(self.chars(_ALNUM, 24, 43, 80) for _ in range(3))
        pem_body = "\n".join(
            self.chars(_ALNUM + "+/", 64) for _ in range(self.randint(1, 12))
        )
        return self.choice(
            [
                *map(
                    self.assigned,
                    [token, token, password, password, weak_password, key, key_id],
                ),
                *(key, key_id, key_id, jwt),
                f"Authorization: Bearer {self.choice([token, jwt])}",
                f"postgres://{self.word(2)}:{password}@db.example.com/app",
                f"the {self.choice(['api key', 'token', 'secret', 'password'])} is {token}",
                f"-----BEGIN RSA PRIVATE KEY-----\n{pem_body}\n-----END RSA PRIVATE KEY-----",
            ]
        )

    def harmless(self) -> str:
        words = self.sample(DICTIONARY, self.randint(2, 5))
        snake = "_".join(words)
        camel = words[0] + "".join(map(str.title, words[1:]))
        digest = self.chars(self.choice([_HEX, _HEX, _ALNUM]), 20, 24, 32, 40, 44, 64)
        filler = self.choice("x*X0") * self.randint(8, 40)
        placeholder = self.choice(
            [
                snake,
                snake.upper(),
                f"<{snake}>",
                f"${{{snake.upper()}}}",
                filler,
                "[SECRET]",
            ]
        )
        code = self.choice(
            [f"{camel}()", f"self.{snake}", f"os.environ[{snake.upper()}]", camel]
        )
        return self.choice(
            [
                *map(self.assigned, [placeholder, placeholder, code, self.word(4)]),
                self.assigned(
                    self.choice([string.digits[1:], string.ascii_lowercase[:12]])
                ),
                *(self.choice(_BENIGN_PREFIXES) + digest for _ in range(2)),
                digest,
                str(uuid.UUID(int=self.getrandbits(128))),
                f"{camel}{self.randint(1, 64)}",
                f"https://example.com/{words[0]}/{digest}",
                self.choice(_TOKEN_PREFIXES) + self.choice([filler, snake]),
                "AKIA" + self.choice([filler * 2, "EXAMPLE" + camel * 3]).upper()[:16],
                f"Authorization: Bearer {placeholder}",
                f"Basic {self.word(6)}",
                f"postgres://user:{self.choice([placeholder, words[0]])}@db.example.com/app",
            ]
        )
