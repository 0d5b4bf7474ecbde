"""Synthetic labeled findings to train the secret scanner on until reviewed ones are available. All values are fake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account admin api app application article auth base blog build cache change client cloud code config
    connection content context create current data database default demo dev document download dummy empty enter env
    environ error example false field file form from get handler header here home host image index info input insert
    invalid item key list load local login main manager message model module name news none null number object
    optional page param pass password path placeholder private process product project property provider public
    query read redacted replace report request required response sample secret server service session set setting
    some static store string system temp test text the this todo token true type undefined update user util value
    version view web word your
    """.split())

_PATHS = (
    "",
    "crawl",
    "src/app.py",
    "web/main.js",
    "config/prod.yaml",
    ".env",
    "docs/setup.md",
    "tests/test_api.py",
)
_SECRET_PREFIXES = (
    "password=",
    'password = "',
    "pwd: ",
    'token = "',
    "API_KEY=",
    '"secret": "',
    "Bearer ",
    "db://app:",
)
_BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5 ",
    'etag: "',
    "request_id=",
    "revision ",
    'checksum = "',
    "",
    "",
)
# Cases repeated by sampling weight: 1 = provider key, 2 = random value, 3 = placeholder, 4 = identifier, 5 = masked key.
_CASES = [1, 2, 3, 4] * 3 + [5]


def generate_synthetic_findings(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate deterministic training rows with `value`, `before`, `after`, `path` and `is_secret`.

    Positive examples are provider keys in any context, and random values assigned to a password, token or key. Negative
    examples are digests, identifiers, paths and numbers, as well as placeholders or code in a secret assignment.
    """

    def random_int(salt: Column | str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(upper_bound)).cast("int")

    def random_choice(salt: str, *choices: Column | str) -> Column:
        return F.elt(random_int(salt, len(choices)) + 1, *map(F.lit, choices))

    def substring(column: str, min_length: int, max_length: int) -> Column:
        return F.substring(
            column, 1, min_length + random_int("length", max_length - min_length + 1)
        )

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    digest = F.sha2(F.col("id").cast("string"), 512)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), r"[\s=]", "")
    dictionary = F.split(F.lit(" ".join(DICTIONARY)), " ")
    base_df = spark.range(count, numPartitions=1).select(
        "id",
        digest.alias("hex"),
        encoded.alias("encoded"),
        F.translate(encoded, "+/", "").alias("mixed"),
        F.translate(encoded, "+/QqZz", "!#$%&*").alias("typed"),
        F.translate(digest, "abcdef", "").alias("digits"),
        F.transform(
            F.lit(list("abcdefgh")),
            lambda salt: dictionary[random_int(salt, len(DICTIONARY))],
        ).alias("words"),
    )
    words = [F.col("words")[i] for i in range(8)]
    provider_key = random_choice(
        "provider",
        concat("AKIA", F.upper(substring("mixed", 16, 16))),
        concat("ASIA", F.upper(substring("mixed", 16, 16))),
        concat(
            random_choice("prefix", "ghp_", "glpat-", "sk_live_", "sk-", "AIza"),
            substring("mixed", 35, 48),
        ),
        concat("xoxb-", substring("digits", 11, 13), "-", substring("mixed", 24, 24)),
        concat(
            "eyJ",
            substring("mixed", 17, 30),
            ".",
            F.reverse(substring("mixed", 40, 70)),
            ".",
            substring("hex", 43, 43),
        ),
        concat(
            "-----BEGIN PRIVATE KEY-----\n",
            F.repeat("encoded", 1 + random_int("lines", 20)),
        ),
    )
    random_value = random_choice(
        "alphabet",
        substring("hex", 12, 64),
        substring("mixed", 8, 48),
        substring("encoded", 20, 64),
        substring("typed", 8, 24),
    )
    placeholder = random_choice(
        "placeholder",
        words[0],
        F.concat_ws("_", *words[:3]),
        concat(words[0], F.initcap(words[1]), F.initcap(words[2])),
        concat("${", F.upper(F.concat_ws("_", *words[:2])), "}"),
        concat("<", F.concat_ws("-", *words[:2]), ">"),
        concat(F.concat_ws(".", *words[:2]), "(", words[2], ")"),
        F.repeat(
            random_choice("filler", "x", "X", "*", "0"), 6 + random_int("length", 35)
        ),
    )
    masked_key = random_choice(
        "mask", "AKIA" + "X" * 16, "ghp_" + "x" * 36, "sk_live_" + "0" * 24
    )
    identifier = random_choice(
        "identifier",
        substring("hex", 20, 64),
        substring("mixed", 20, 64),
        substring("digits", 20, 30),
        F.regexp_replace(
            substring("hex", 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        F.concat_ws("/", words[0], substring("digits", 2, 4), *words[1:4]),
        F.concat_ws("_", *words[:4], substring("digits", 1, 4)),
    )
    cases_df = base_df.withColumns(
        {
            "case": F.lit(_CASES)[random_int("case", len(_CASES))],
            "secret_lead": random_choice("lead", *_SECRET_PREFIXES),
            "any_lead": random_choice(
                "with lead",
                random_choice("lead", *_SECRET_PREFIXES),
                "",
                "",
                "key_id = ",
            ),
        }
    )
    prefix = F.elt(
        "case",
        "any_lead",
        "secret_lead",
        "secret_lead",
        random_choice("lead", *_BENIGN_PREFIXES),
        "any_lead",
    )
    return cases_df.select(
        F.elt(
            "case", provider_key, random_value, placeholder, identifier, masked_key
        ).alias("value"),
        F.concat_ws(" ", *words[4:6], prefix).alias("before"),
        F.concat_ws(" ", F.lit(""), *words[6:]).alias("after"),
        random_choice("path", *_PATHS).alias("path"),
        (F.col("case") <= 2).alias("is_secret"),
    )
