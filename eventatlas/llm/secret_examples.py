"""Synthetic labelled findings to bootstrap the secret scanner before hand-labelled data exists.

Examples are rule-based: random values in real credential formats, plus common false positives,
each embedded in its typical context.
"""

import json
import random
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account admin api app application assets auth base bucket build cache change client
    cloud code com config connection content controller create current data database default demo
    docs download dummy element enable environment error event example factory fake false field
    file format get group handler hash header here home host html http image index input insert
    internal item json key layout length library list load local login main manager max message
    method model module name network node none null number object option output page password path
    placeholder private process production project provider public query read record redacted
    replace report request resource response result sample secret server service session set
    setting source static status storage string system table temp test text the time token true
    type update user value version view with write xxx your
""".split()

# Known issuer token prefixes, mapped to the length and alphabet of the rest of the token.
_UPPER = string.ascii_uppercase + string.digits
_MIXED = string.ascii_letters + string.digits
TOKEN_FORMATS_BY_PREFIX = {
    "AKIA": (16, _UPPER),
    "ASIA": (16, _UPPER),
    "AIza": (35, _MIXED + "-_"),
    "ghp_": (36, _MIXED),
    "gho_": (36, _MIXED),
    "glpat-": (20, _MIXED + "-_"),
    "hf_": (34, string.ascii_letters),
    "npm_": (36, _MIXED),
    "sk_live_": (24, _MIXED),
    "xoxb-": (48, _MIXED + "-"),
    "eyJ": (120, _MIXED + "-_."),
}

_HEX = "0123456789abcdef"
_SECRET_NAMES = (
    "password passwd pwd secret client_secret token auth_token api_key apiKey".split()
)
_DIGEST_NAMES = (
    "commit sha256 sha1 md5 checksum digest etag revision uuid request_id".split()
)
_PLAIN_NAMES = "name title class href version date author path value colour".split()
_ASSIGNMENT_FORMATS = [
    ("=", " "),
    (" = ", " "),
    (' = "', '" '),
    ("='", "' "),
    (": ", "\n"),
    ('": "', '",'),
]
_URL_SCHEMES = "amqp ftp https mongodb mysql postgres redis".split()
_PRODUCTION_PATHS = [
    "",
    "web",
    "news",
    "forum",
    "src/app.py",
    ".env",
    "config/settings.yml",
    "deploy.sh",
]
_SAMPLE_PATHS = [
    "tests/fixtures.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
]


class _FindingGenerator:
    """Seeded random generator for synthetic findings and their components."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.chance.choices(alphabet, k=self.chance.choice(lengths)))

    def word(self, *lengths: int) -> str:
        """Generate a pronounceable pseudoword in lower, title or upper case."""
        length = self.chance.choice(lengths)
        syllables = (
            self.chars("bcdfghlmnnprrsstttvwz", 0, 1, 1, 2, 3)
            + self.chars("aaeeeiiou", 1, 1, 2)
            for _ in range(length)
        )
        apply_case = self.chance.choice([str.lower, str.lower, str.title, str.upper])
        return apply_case("".join(syllables)[:length])

    def prose(self) -> str:
        return " ".join(self.word(2, 3, 5, 8) for _ in range(8))

    def identifier(self) -> str:
        words = self.chance.choices(DICTIONARY, k=self.chance.randint(3, 6))
        separator = self.chance.choice(["_", "-", "/", ""])
        apply_case = (
            self.chance.choice([str.lower, str.upper]) if separator else str.title
        )
        return separator.join(map(apply_case, words)) + self.chars(
            string.digits, 0, 0, 0, 1, 4
        )

    def placeholder(self) -> str:
        name = self.identifier()
        variants = [name, f"<{name}>", f"${{{name}}}", f"config.{name}"]
        variants += ["x" * 20, "*" * 10, "changeme"]
        return self.chance.choice(variants)

    def issued_token(self) -> str:
        prefix, (length, alphabet) = self.chance.choice(
            list(TOKEN_FORMATS_BY_PREFIX.items())
        )
        return prefix + self.chars(alphabet, length)

    def hexadecimal(self) -> str:
        return self.chars(_HEX, *range(16, 33), 32, 32, 40, 40, 40, 48, 64, 64)

    def random_string(self) -> str:
        return self.chars(
            self.chance.choice([_MIXED, _MIXED + "+/", _UPPER]), *range(16, 65)
        )

    def password(self) -> str:
        if self.chance.random() < 0.6:
            return self.chars(_MIXED + "!@#$%^*", *range(8, 21))
        return (
            self.word(5, 7, 9)
            + self.chars(string.digits, 2, 3, 4)
            + self.chars("!@#$", 1)
        )

    def uuid(self) -> str:
        return "-".join(self.chars(_HEX, length) for length in (8, 4, 4, 4, 12))

    def number(self) -> str:
        return self.chars(string.digits, *range(16, 25))

    def long_word(self) -> str:
        return self.word(*range(16, 45))

    def short_word(self) -> str:
        return self.word(*range(8, 16))

    def finding(
        self,
        make_value: Callable[[], str],
        names: Sequence[str],
        paths: Sequence[str],
        is_secret: bool,
    ) -> dict:
        """Generate a finding with the value assigned to one of `names`, or in prose if there are none."""
        before = f"{self.prose()} "
        after = self.chance.choice([" ", ", ", ".\n"])
        if names:
            assignment, after = self.chance.choice(_ASSIGNMENT_FORMATS)
            before += (
                self.chance.choice([str, str.upper])(self.chance.choice(names))
                + assignment
            )
        return {
            "path": self.chance.choice(paths),
            "before": before,
            "candidate": make_value(),
            "after": after + self.prose(),
            "is_secret": is_secret,
        }

    def login(
        self, make_value: Callable[[], str], paths: Sequence[str], is_secret: bool
    ) -> dict:
        """Generate a finding with the value as the password in a URL."""
        finding = self.finding(make_value, [], paths, is_secret)
        finding[
            "before"
        ] += f"{self.chance.choice(_URL_SCHEMES)}://{self.word(4, 6, 9)}:"
        finding["after"] = (
            f"@{self.word(5, 8).lower()}.example/{self.word(4, 7)}{finding['after']}"
        )
        return finding


def generate_synthetic_findings(
    spark: SparkSession, rows_per_category: int = 150, seed: int = 0
) -> DataFrame:
    """Generate `rows_per_category` labelled findings for each category of example.

    The columns are `path`, `before`, `candidate`, `after` and `is_secret`.
    """
    generator = _FindingGenerator(seed)
    all_paths = _PRODUCTION_PATHS + _SAMPLE_PATHS
    prod_weighted_paths = 4 * _PRODUCTION_PATHS + _SAMPLE_PATHS
    finding_specs = [
        (generator.issued_token, [], prod_weighted_paths, True),
        (
            generator.issued_token,
            _SECRET_NAMES + _PLAIN_NAMES,
            prod_weighted_paths,
            True,
        ),
        (generator.hexadecimal, _SECRET_NAMES, prod_weighted_paths, True),
        (generator.random_string, _SECRET_NAMES, prod_weighted_paths, True),
        (generator.uuid, _SECRET_NAMES, prod_weighted_paths, True),
        (generator.password, _SECRET_NAMES, _PRODUCTION_PATHS, True),
        (generator.password, _SECRET_NAMES, _SAMPLE_PATHS, False),
        (generator.password, _PLAIN_NAMES, all_paths, False),
        (generator.placeholder, _SECRET_NAMES, all_paths, False),
        (generator.short_word, _SECRET_NAMES + _PLAIN_NAMES, all_paths, False),
        (generator.hexadecimal, _DIGEST_NAMES, all_paths, False),
        (generator.hexadecimal, [], all_paths, False),
        (generator.random_string, _DIGEST_NAMES + _PLAIN_NAMES, all_paths, False),
        (generator.uuid, _DIGEST_NAMES, all_paths, False),
        (generator.identifier, [], all_paths, False),
        (generator.long_word, [], all_paths, False),
        (generator.number, [], all_paths, False),
    ]
    login_specs = [
        (generator.password, _PRODUCTION_PATHS, True),
        (generator.hexadecimal, prod_weighted_paths, True),
        (generator.placeholder, all_paths, False),
    ]
    findings = [
        generator.finding(*spec)
        for spec in finding_specs
        for _ in range(rows_per_category)
    ]
    findings += [
        generator.login(*spec) for spec in login_specs for _ in range(rows_per_category)
    ]
    schema = (
        "path string, before string, candidate string, after string, is_secret boolean"
    )
    # Pass the rows to the JVM as a single JSON literal to avoid running Python on the executors.
    parsed = from_json(lit(json.dumps(findings)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
