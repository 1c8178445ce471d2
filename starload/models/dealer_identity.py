"""Entity resolution for dealer ids that refer to the same business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import parse_booking_day
from starload.functions.text import ascii_lower, null_if_empty
from starload.operators.components import group_by_shared_tokens
from starload.operators.joins import lookup, union_all
from starload.operators.sizing import get_shuffle_partitions
from starload.schema import DEALER
from starload.scratch import materialize

# In shorter strings, a one-character difference is not evidence of a typo.
MIN_FUZZY_MATCH_LENGTH = 6

# Mistyped ids have few sales. An id is established once it has this many sales and this share of the survivor's.
ESTABLISHED_MIN_SALES = 5
ESTABLISHED_MIN_SHARE = 0.05

# Accented Latin letters and the ASCII letters they are normalized to for matching.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def find_identity_groups(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return each dealer id with its ``group_id`` and ``group_size``.

    Ids that have used the same name, ignoring leading and trailing spaces and ASCII case, belong to
    the same group. Grouping is transitive.
    """
    name = null_if_empty(ascii_lower(F.trim("dealer_name")))
    names = materialize(
        _aggregate_spellings(sales, dealers).select("dealer_id", name.alias("name"))
    )
    groups = materialize(group_by_shared_tokens(names, "dealer_id", "name"))
    return lookup(
        groups,
        groups.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )


def propose_merges(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return one row per dealer id that should be merged into another, for manual review.

    Two ids are linked if they differ only in case, spaces and punctuation, or if they have used names at most one
    typo apart and the ids are also at most one typo apart or end in consecutive numbers. In each linked group,
    the id with the most sales is the survivor. ``evidence`` is ``same_id`` or the weaker ``similar_id_and_name``.
    Each id is reported with its most frequent name and lowest stored key, which is null if it is not in the dimension.

    An established id whose active period mostly overlaps the survivor's is a separate business with the same name,
    since a renumbered dealer stops using its old id. It is excluded unless the normalized ids are equal.

    The reported names may not be the ones that matched, so each row also includes one direct link: ``linked_id``,
    which is the survivor if the two are directly linked, and the ``linking_name`` and ``linked_name`` used by the
    two ids. Both names are null if the match is on id alone.
    """
    norm_cols = {
        "id_form": _normalize_text(F.col("dealer_id")),
        "name_form": _normalize_text(F.col("dealer_name")),
    }
    spellings = materialize(
        _aggregate_spellings(sales, dealers).withColumns(norm_cols)
    ).filter(F.isnotnull("id_form"))
    tokens = materialize(_build_match_tokens(spellings))
    groups = group_by_shared_tokens(tokens, "dealer_id", "token")
    profiles = spellings.groupBy("dealer_id", "id_form").agg(
        F.max(F.struct(F.isnotnull("dealer_name"), "sale_rows", "dealer_name"))[
            "dealer_name"
        ].alias("dealer_name"),
        F.min(DEALER.key).alias(DEALER.key),
        F.sum("sale_rows").alias("sale_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    members = materialize(profiles.join(groups, "dealer_id"))
    top_seller = F.min(F.struct(-F.col("sale_rows"), *profiles.columns))
    survivors = members.groupBy("group_id").agg(top_seller.alias("survivor"))

    id_distance = F.levenshtein("id_form", "survivor.id_form")
    overlap_days = F.least("last_day", "survivor.last_day") - F.greatest(
        "first_day", "survivor.first_day"
    )
    is_established = F.expr(
        f"sale_rows >= greatest({ESTABLISHED_MIN_SALES}, survivor.sale_rows * {ESTABLISHED_MIN_SHARE})"
    )
    is_separate_business = (
        (id_distance > 0)
        & is_established
        & (2 * overlap_days > F.expr("last_day - first_day"))
    )
    return (
        lookup(members, survivors, ["group_id"])
        .filter(F.col("dealer_id") != F.col("survivor.dealer_id"))
        .filter(~is_separate_business.eqNullSafe(True))
        .join(_find_best_links(tokens, members), "dealer_id")
        .select(
            "dealer_id",
            "dealer_name",
            DEALER.key,
            "sale_rows",
            F.col("survivor.dealer_id").alias("merge_into_id"),
            F.col("survivor.dealer_name").alias("merge_into_name"),
            F.col(f"survivor.{DEALER.key}").alias("merge_into_key"),
            id_distance.alias("id_distance"),
            F.when(id_distance == 0, "same_id")
            .otherwise("similar_id_and_name")
            .alias("evidence"),
            "link.*",
        )
    )


def _find_best_links(tokens: DataFrame, members: DataFrame) -> DataFrame:
    """Return each linked ``dealer_id`` with its ``link`` to the top-selling other id that shares a token with it.

    To avoid enumerating pairs, each id links to the token's first-ranked id, which in turn links to the last-ranked.
    """
    dealer = F.struct(
        (-F.col("sale_rows")).alias("rank"), "dealer_id", "dealer_name"
    ).alias("holder")
    ranked = materialize(
        lookup(tokens, members.select("dealer_id", "sale_rows"), ["dealer_id"]).select(
            "token", dealer
        )
    )
    bounds = ranked.groupBy("token").agg(
        F.min("holder").alias("first"), F.max("holder").alias("last")
    )
    shared = lookup(
        ranked,
        materialize(bounds.filter("first.dealer_id != last.dealer_id")),
        ["token"],
        "inner",
    )
    links = shared.withColumn(
        "other", F.expr("IF(holder.dealer_id = first.dealer_id, last, first)")
    ).selectExpr(
        "holder.dealer_id",
        "other.rank",
        "struct(other.dealer_id linked_id, holder.dealer_name linking_name, other.dealer_name linked_name) AS link",
    )
    return links.groupBy("dealer_id").agg(
        F.min(F.struct("rank", "link"))["link"].alias("link")
    )


def _aggregate_spellings(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return ``sale_rows``, the sales date range and the lowest key per distinct id and name, excluding empty ids."""
    dealer_sales = sales.select(
        *DEALER.member_columns, parse_booking_day().alias("day")
    )
    combined = union_all([dealer_sales, dealers.select(*DEALER.schema)])
    date_range = F.min("day").alias("first_day"), F.max("day").alias("last_day")
    return (
        combined.filter(F.col("dealer_id") != "")
        .groupBy(*DEALER.member_columns)
        .agg(
            F.count_if(F.isnull(DEALER.key)).alias("sale_rows"),
            F.min(DEALER.key).alias(DEALER.key),
            *date_range,
        )
    )


def _normalize_text(text: Column) -> Column:
    """Fold case, strip common accents and keep only letters and digits. Return null if the result is empty."""
    folded = F.translate(F.lower(F.upper(text)), _ACCENTED, _UNACCENTED)
    return null_if_empty(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", ""))


def _build_match_tokens(spellings: DataFrame) -> DataFrame:
    """Return ``dealer_id``, ``token`` and the source ``dealer_name``. Ids share a token if and only if they match.

    Strings one typo apart become equal after deleting at most one character from each (symmetric deletion).
    Fuzzy matching therefore reduces to equality on deletion variants, with no pairwise dealer comparisons.
    """
    named = spellings.filter(F.isnotnull("name_form")).withColumn(
        "name", F.xxhash64("name_form")
    )
    variants = _explode_deletion_variants(
        named.select("name", "name_form").distinct(), "name_form", "name_variant"
    )
    similar_names = _filter_shared_variants(
        variants.select("name", "name_variant"), holder="name"
    )

    aliases = named.groupBy("dealer_id", "id_form", "name").agg(
        F.min("dealer_name").alias("dealer_name")
    )
    fuzzy_aliases = lookup(aliases, similar_names, ["name"], "inner")
    by_name = _filter_shared_variants(
        union_all([aliases.withColumn("name_variant", F.col("name")), fuzzy_aliases]),
        "id_form",
    )
    by_name_and_id = union_all(
        [
            _explode_deletion_variants(by_name, "id_form", "id_variant"),
            _explode_id_variants(by_name),
        ]
    )
    fuzzy_token = F.concat_ws("/", "name_variant", "id_variant").alias("token")
    id_tokens = spellings.select("dealer_id", F.col("id_form").alias("token"))
    return union_all(
        [id_tokens, by_name_and_id.select("dealer_id", fuzzy_token, "dealer_name")]
    ).distinct()


def _filter_shared_variants(df: DataFrame, holder: str) -> DataFrame:
    """Keep rows whose ``name_variant`` has multiple ``holder`` values. The rest, the vast majority, cannot match."""
    materialized = materialize(df)
    is_shared = F.min(F.xxhash64(holder)) != F.max(F.xxhash64(holder))
    shared = (
        materialized.groupBy("name_variant")
        .agg(is_shared.alias("shared"))
        .filter("shared")
        .drop("shared")
    )
    return materialize(
        lookup(materialized, materialize(shared), ["name_variant"], "left_semi")
    )


def _explode_deletion_variants(
    df: DataFrame, text_col: str, variant_col: str
) -> DataFrame:
    """Emit one row for the original text and one per single-character deletion, hashed to keep long texts compact."""
    max_position = F.when(
        F.length(text_col) >= MIN_FUZZY_MATCH_LENGTH, F.length(text_col)
    ).otherwise(0)
    # Repartition first: the explode multiplies rows, so partitions sized for the input would be too large.
    exploded = df.repartition(get_shuffle_partitions(df)).withColumn(
        "gap", F.explode(F.sequence(F.lit(0), max_position))
    )
    variant = F.expr(f"concat(left({text_col}, gap - 1), substr({text_col}, gap + 1))")
    return exploded.withColumn(variant_col, F.xxhash64(variant)).drop("gap")


def _explode_id_variants(df: DataFrame) -> DataFrame:
    """Emit rows for an id's numeric suffix and the next number, so consecutive ids share an ``id_variant``."""
    suffix = null_if_empty(F.regexp_extract("id_form", r"[0-9]{1,18}\z", 0)).cast(
        "bigint"
    )
    return df.filter(suffix.isNotNull()).withColumn(
        "id_variant", F.explode(F.array(suffix, suffix + 1))
    )
