"""Synthetic labelled findings to bootstrap the secret scanner before any have been triaged.

All values are generated from hashes of the row number; none is a real credential.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.secrets import DICTIONARY

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_NAMES = (
    """token api_key apiKey secret client_secret access_token AUTH_TOKEN SECRET_KEY
    private_key credentials password""".split()
)
_PASSWORD_NAMES = "password passwd DB_PASSWORD pwd passphrase secret".split()
_ASSIGNMENT_SEPARATORS = [' = "', "=", ": ", '": "', " = '", '="', " = "]
_BENIGN_PREFIXES = [
    *(
        "commit ",
        "sha256: ",
        "sha256:",
        "checksum = ",
        "md5 ",
        "digest: ",
        'integrity="',
        "ETag: ",
    ),
    *(
        "uuid: ",
        "request_id=",
        '"id": "',
        "revision ",
        'hash = "',
        "data:image/png;base64,",
    ),
]
_PLACEHOLDERS = """changeme your_api_key_here YOUR_TOKEN_HERE <your-token> <password> ${SECRET_KEY}
    $DB_PASSWORD {{token}} ******** xxxxxxxxxxxxxxxx XXXXXXXX example_key_123 [REDACTED] required
    undefined os.environ[ process.env.API_KEY getenv( self.password config.secret get_token()
    placeholder 0000000000000000000000 abcdefghijklmnop1234567890 string password""".split()
_PATHS = """src/client.py config/prod.yaml .env deploy/settings.json app/main.go web/page forum
    notes.txt crawl docs/guide.md tests/test_client.py""".split()
_BENIGN_PATHS = (
    "README.md docs/api.md tests/fixtures/data.json package-lock.json go.sum".split()
)


def _draw(salt: str, n_choices: int, *extra_columns: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt), *extra_columns), F.lit(n_choices)).cast(
        "int"
    )


def _choose_literal(salt: str, choices: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(choices)), "\t")[_draw(salt, len(choices))]


def _choose_column(salt: str, *choices: Column) -> Column:
    return F.elt(_draw(salt, len(choices)) + 1, *choices)


def _random_string(alphabet: str, min_length: int, max_length: int) -> Column:
    positions = F.sequence(
        F.lit(1), min_length + _draw("length", max_length - min_length + 1)
    )
    characters = F.transform(
        positions,
        lambda i: F.lit(alphabet).substr(
            _draw(alphabet, len(alphabet), i) + 1, F.lit(1)
        ),
    )
    return F.array_join(characters, "")


def _random_words(salt: str, separator: str, n_words: int) -> Column:
    return F.concat_ws(
        separator, *(_choose_literal(f"{salt}{i}", DICTIONARY) for i in range(n_words))
    )


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4000
) -> DataFrame:
    """Generate labelled keys, passwords and false positives for ``SecretScanner.fit``."""
    hexadecimal = _choose_column(
        "case", _random_string(_HEX, 24, 64), F.upper(_random_string(_HEX, 24, 64))
    )
    base64 = _random_string(_ALPHANUMERIC + "+/", 24, 88)
    opaque_token = _choose_column(
        "alphabet", hexadecimal, _random_string(_ALPHANUMERIC, 16, 64), base64
    )
    vendor_token = _choose_column(
        "vendor",
        F.concat(
            F.lit("AKIA"), _random_string(string.ascii_uppercase + "234567", 16, 16)
        ),
        F.concat(
            _choose_literal("prefix", ["ghp_", "sk-", "xoxb-", "eyJ"]),
            _random_string(_ALPHANUMERIC, 20, 160),
        ),
        F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"),
            _random_string(_ALPHANUMERIC + "+/", 60, 400),
        ),
    )
    password = _choose_column(
        "style",
        _random_string(_ALPHANUMERIC + "!#%^*", 8, 20),
        F.concat(
            F.initcap(_random_string(string.ascii_lowercase, 4, 9)),
            _random_string("0123456789!", 1, 4),
        ),
        F.concat(
            _random_string(string.ascii_lowercase, 5, 9),
            _random_string(string.digits, 1, 4),
        ),
    )
    identifier = _choose_column(
        "name",
        F.replace(F.initcap(_random_words("name", " ", 4)), F.lit(" ")),
        F.concat(
            _random_words("name", "_", 3),
            F.lit("_v"),
            _random_string(string.digits, 1, 2),
        ),
        F.concat(
            _random_words("name", "/", 3),
            F.lit("/"),
            _random_string(string.digits, 2, 8),
        ),
        F.concat(
            _random_string(string.ascii_lowercase + "-", 14, 40),
            _random_string(string.digits, 1, 4),
        ),
        _random_string(string.digits, 16, 24),
        F.regexp_replace(
            _random_string(_HEX, 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
    )
    prose = F.concat(_random_words("prose", " ", 3), F.lit(" "))
    separator = _choose_literal("sign", _ASSIGNMENT_SEPARATORS)
    key_context = F.concat(prose, _choose_literal("key", _KEY_NAMES), separator)
    password_context = _choose_column(
        "lead",
        F.concat(prose, _choose_literal("key", _PASSWORD_NAMES), separator),
        F.lit("db://admin:"),
    )
    inline_context = _choose_literal(
        "told",
        ["Authorization: Bearer ", "my api key is ", "use the token ", "secret "],
    )
    placeholder = _choose_column(
        "unfilled",
        _choose_literal("placeholder", _PLACEHOLDERS),
        _random_words("name", "_", 2),
    )
    word = _random_string(string.ascii_lowercase, 6, 14)
    sentence = F.concat(
        F.initcap(word), _random_string(string.ascii_lowercase + " " * 5, 1, 50)
    )
    plain_text = F.concat(
        _choose_column("plain", word, F.initcap(word), sentence),
        _choose_literal("stop", ["", "."]),
    )
    templates = [
        (True, key_context, opaque_token),
        (True, _choose_column("lead", key_context, inline_context), opaque_token),
        (True, _choose_column("lead", key_context, prose), vendor_token),
        (True, password_context, password),
        (
            False,
            F.concat(prose, _choose_literal("harmless", _BENIGN_PREFIXES)),
            opaque_token,
        ),
        (False, prose, _choose_column("bare", identifier, identifier, hexadecimal)),
        (
            False,
            _choose_column("unfilled lead", key_context, password_context),
            placeholder,
        ),
        (False, key_context, plain_text),
    ]
    finding = F.coalesce(
        *(
            F.when(
                F.col("id") % len(templates) == i, F.struct(F.lit(label), before, value)
            )
            for i, (label, before, value) in enumerate(templates)
        )
    ).cast("struct<is_secret: boolean, before: string, value: string>")
    findings_df = spark.range(n_findings, numPartitions=1).select(
        "id", F.inline(F.array(finding))
    )
    use_benign_path = ~F.col("is_secret") & (_draw("place", 3) == 0)
    return findings_df.select(
        "value",
        "before",
        F.concat(F.lit(" "), _random_words("after", " ", 3)).alias("after"),
        F.when(use_benign_path, _choose_literal("path", _BENIGN_PATHS))
        .otherwise(_choose_literal("path", _PATHS))
        .alias("path"),
        "is_secret",
    )
