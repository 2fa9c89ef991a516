"""Secret detection: broad regexes find candidates and a random forest filters false positives.

The entire scan, including model inference, runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from areascore.frames import with_columns_no_inline
from areascore.llm.corpus import KEY, checkpoint, whole_text
from areascore.llm.sql_forest import fit_forest_sql

CONTEXT_CHARS = 48

# A candidate cannot start directly after a key character. Matching takes linear time.
_CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    r"""(?<=[=:] ?["'])[^\s"']{6,}+(?=["'])""",  # a quoted value
    r"""(?<=\w=)[^\s"'=&;,]{6,}+=*+""",  # a value in an environment file or a query string
    r"""(?<=\w:)[^\s"':/@]{6,}+(?=@)""",  # a password in a URL
    r"(?=[A-Za-z+/_-]*+\d)[\w+/-]{16,}+(?!=[^\s=])=*+",  # any long token containing a digit
)
CANDIDATE_REGEX = rf"(?<![\w+/-])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Known secret formats that identify the provider or credential type.
SECRET_KIND_PATTERNS = {
    "private_key": "^-----BEGIN",
    "json_web_token": r"^eyJ.*\.",
    "aws_access_key": "^(AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": "^(gh[pousr]|github_pat)_",
    "slack_token": "^xox[abprs]-",
    "google_api_key": "^AIza",
}

# Words that are common in identifiers and placeholders but unlikely in random keys.
DICTIONARY = """
    access account admin and api application auth back base build cache change class client code
    config connection content create data default demo dev dummy enter env error example fake field
    file for form function get handler here home host image index input insert item java key last
    layer line list load local login main manager max message model module name new node none not
    null number object option out page pass path place holder private prod public read redacted
    release replace report request response sample script secret server service session set size
    spring start state string style system table temp test text the this time todo token true type
    update user util value version view word xxx your
""".split()
# Keywords that indicate a credential or a false positive, in the surrounding text or file path.
SECRET_WORDS = "api|auth|bearer|credential|key|pass|private|pwd|secret|token"
HARMLESS_WORDS = (
    r"card|checksum|class|commit|digest|etag|example|hash|integrity|md5|name|order|rev|sha\d"
    r"|(\b|_|uu)id\b|version"
)
SAMPLE_PATHS = "doc|example|fixture|lock|mock|readme|sample|spec|test|vendor"
CONFIG_PATHS = (
    r"\.env|\.ini|\.pem|\.properties|\.ya?ml|conf|credential|deploy|secret|setting"
)


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract candidate secrets as rows of doc_id, path, start, candidate, before and after.

    ``start`` is a zero-based code point offset. ``before`` and ``after`` hold the context on the
    same line, up to the adjacent candidate. ``path`` names the column with the document's source
    path. Input rows are deduplicated; null ids and paths are preserved.
    """
    df = docs.select(
        col("doc_id").cast("long"),
        xxhash64(whole_text()).alias("text_hash"),
        (col(path) if path else lit(None)).cast("string").alias("path"),
        whole_text().alias("text"),
    )
    df = with_columns_no_inline(
        df, found=regexp_extract_all("text", lit(CANDIDATE_REGEX), 0)
    )
    df = with_columns_no_inline(
        df.where("size(found) > 0"), gaps=split("text", CANDIDATE_REGEX)
    )
    candidates = df.select("*", posexplode("found").alias("n", "candidate")).selectExpr(
        *KEY,
        "path",
        "n",
        "candidate",
        "length(gaps[n]) + length(candidate) AS advance",
        rf"substring_index(right(gaps[n], {CONTEXT_CHARS}), '\n', -1) AS before",
        rf"substring_index(left(gaps[n + 1], {CONTEXT_CHARS}), '\n', 1) AS after",
    )
    end = F.sum("advance").over(Window.partitionBy(*KEY, "path").orderBy("n"))
    start = (end - F.length("candidate")).alias("start")
    return candidates.distinct().select(
        "doc_id", "path", start, "candidate", "before", "after"
    )


def features() -> dict[str, Column]:
    """Build the model's feature expressions from the candidate, before, after and path columns."""
    candidate, before, after, path = map(
        whole_text, ("candidate", "before", "after", "path")
    )
    before, after, path = map(lower, (before, after, path))
    length = greatest(F.length(candidate), lit(1))
    last_word = regexp_extract(before, r"(\w+)\W*$", 1)

    def char_fraction(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    longest_first = sorted(DICTIONARY, key=len, reverse=True)
    columns = {
        "length": length,
        "class_transitions": match_rate(r"[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+") - 1 / length,
        "case_transitions": match_rate("[a-z][A-Z]"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digit_share": char_fraction(candidate, r"\d+"),
        "hex_share": char_fraction(candidate, r"[\da-fA-F]+"),
        "symbol_share": char_fraction(candidate, r"[^a-zA-Z\d]+"),
        "dictionary_coverage": char_fraction(lower(candidate), "|".join(longest_first)),
        "known_format": candidate.rlike("|".join(SECRET_KIND_PATTERNS.values())),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "in_url": before.rlike(r"://\S*:$") & after.startswith("@"),
        "named_secret": last_word.rlike(SECRET_WORDS),
        "named_harmless": last_word.rlike(HARMLESS_WORDS),
        "secret_words": regexp_count(concat_ws(" ", before, after), lit(SECRET_WORDS)),
        "harmless_words": regexp_count(
            concat_ws(" ", before, after), lit(HARMLESS_WORDS)
        ),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(CONFIG_PATHS),
    }
    return {name: column.cast("double") for name, column in columns.items()}


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest, compiled to SQL that maps ``features`` to a secret probability."""

    sql: str


def fit_secret_filter(
    findings: DataFrame, max_rows: int = 10_000, num_trees: int = 20, max_depth: int = 8
) -> SecretFilter:
    """Train on labelled findings: candidate, before, after, path and a boolean ``is_secret``.

    Samples at most ``max_rows`` distinct findings by hash. Unlabelled rows are excluded and null
    texts are treated as empty. Without training data, every candidate is classified as a secret.
    """
    columns = ("candidate", "before", "after", "path", "is_secret")
    labelled = findings.select(*columns).where("is_secret IS NOT NULL").distinct()
    sample = labelled.orderBy(xxhash64(*columns)).limit(max_rows)
    feature_cols = features()
    train_df = sample.withColumns(feature_cols).select(
        *feature_cols, col("is_secret").cast("double")
    )
    # Use a single partition so the forest's random sampling does not depend on the session.
    train_df = checkpoint(train_df, "findings").coalesce(1)
    if train_df.isEmpty():
        return SecretFilter("1D")
    return SecretFilter(
        fit_forest_sql(train_df, list(feature_cols), "is_secret", num_trees, max_depth)
    )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each match from ``find_candidates``, omitting the candidate text from the output.

    Returns doc_id, path, the span ``start:end`` in code points, its ``kind``, the model's
    ``probability`` and ``is_secret``. Documents without candidates, null or empty texts, and empty
    tables produce no rows. A probability equal to the threshold is classified as a secret.

    Texts are scanned in full regardless of length. Input rows are deduplicated, null ids and paths
    are preserved, and other columns are ignored.
    """
    with_features = with_columns_no_inline(find_candidates(docs, path), **features())
    scored = with_columns_no_inline(with_features, probability=secret_filter.sql)
    kinds = (
        when(col("candidate").rlike(pattern), kind)
        for kind, pattern in SECRET_KIND_PATTERNS.items()
    )
    return scored.select(
        "doc_id",
        "path",
        "start",
        (col("start") + F.length("candidate")).alias("end"),
        coalesce(*kinds, lit("generic")).alias("kind"),
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )
