"""Category labels of the feature tables: pair types, token families and binned levels.

Three feature dialects exist and they label differently:

* ``export`` -- the daily export of all pools: half-open bins ``[a, b)`` and a symbol-list pair type.
* ``dense``  -- the gap-filled stablecoin table: bins ``(a, b]`` with NULL outside them and a token-family pair type.
* ``curated`` -- the relabelled training sets: as ``dense`` with larger families, ``unknown`` names and NULL maturity on
  day 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased symbols that count as stable in the export dialect's pair type.
STABLE_PAIR_SYMBOLS = ("USDC", "USDT", "DAI", "FRAX", "BUSD", "TUSD", "USDP", "GUSD", "LUSD", "USDD", "GHO", "PYUSD")

# Token families of stablecoin pairs, dense variant: major, yield-bearing, euro and other USD symbols.
DENSE_FAMILIES = {
    "major": ("USDC", "USDT", "DAI", "FRAX"),
    "yield": ("USDE", "SUSDE", "USDS", "SUSDS"),
    "euro": ("EUROC", "EURT"),
    "other_usd": ("TUSD", "GUSD", "PYUSD", "GHO", "FRXUSD"),
}

# Curated variant: the dense families plus these additions.
CURATED_FAMILIES = {
    "major": ("USDC", "USDT", "DAI", "FRAX"),
    "yield": ("USDE", "SUSDE", "USDS", "SUSDS", "OUSD", "SYRUPUSDC"),
    "euro": ("EUROC", "EURT"),
    "other_usd": ("TUSD", "GUSD", "PYUSD", "GHO", "FRXUSD", "RLUSD", "MUSD", "USDP", "USDD", "USTC", "WCUSD"),
}

PAIR_FAMILY_LABELS = ("major_usd", "yield_bearing", "eur_stablecoin", "mixed_usd", "other", "unknown")
DENSE_ACTIVITY_LABELS = ("very_low", "low", "medium", "high")
DENSE_MATURITY_LABELS = ("new", "young", "mature", "established")
DENSE_VOLATILITY_LABELS = ("stable", "low_vol", "medium_vol", "high_vol")


def pair_type_by_symbol(symbol0: Column, symbol1: Column, stable=STABLE_PAIR_SYMBOLS) -> Column:
    """``stable_stable`` / ``stable_other`` / ``other`` from two symbols, upper-cased as given; NULL is not stable."""
    s0 = F.coalesce(F.upper(symbol0).isin(*stable), F.lit(False))
    s1 = F.coalesce(F.upper(symbol1).isin(*stable), F.lit(False))
    return (F.when(s0 & s1, "stable_stable")
            .when(s0 | s1, "stable_other")
            .otherwise("other"))


def pair_family(pool_name: Column, curated: bool) -> Column:
    """Token-family pair type of a ``A/B`` pool name; first matching rule wins.

    Parts are trimmed and upper-cased. A name that is not exactly two parts is ``other`` (dense) or ``unknown``
    (curated).
    """
    families = CURATED_FAMILIES if curated else DENSE_FAMILIES
    parts = F.transform(F.split(pool_name, "/", -1), lambda p: F.upper(F.regexp_replace(p, r"^\s+|\s+$", "")))
    a = F.get(parts, 0)
    b = F.get(parts, 1)

    def member(x: Column, family: str) -> Column:
        return x.isin(*families[family])

    def major_or_other(x: Column) -> Column:
        return member(x, "major") | member(x, "other_usd")

    label = (F.when(member(a, "major") & member(b, "major"), "major_usd")
             .when(member(a, "yield") | member(b, "yield"), "yield_bearing")
             .when(member(a, "euro") | member(b, "euro"), "eur_stablecoin")
             .when(major_or_other(a) & major_or_other(b), "mixed_usd")
             .otherwise("other"))
    two_parts = pool_name.contains("/") & (F.size(parts) == 2)
    return F.when(F.coalesce(two_parts, F.lit(False)), label).otherwise("unknown" if curated else "other")


def activity_level(tx_count: Column, dialect: str = "export") -> Column:
    if dialect == "export":
        return F.when(tx_count < 5, "low").when(tx_count < 20, "medium").otherwise("high")
    return (F.when(tx_count <= 0, None).when(tx_count <= 1, "very_low").when(tx_count <= 5, "low")
            .when(tx_count <= 20, "medium").otherwise("high"))


def pool_maturity(days_since_start: Column, dialect: str = "export") -> Column:
    d = days_since_start
    if dialect == "export":
        return F.when(d < 7, "new").when(d < 30, "young").when(d < 90, "mature").otherwise("established")
    lowest = 0 if dialect == "curated" else -1
    return (F.when(d <= lowest, None).when(d <= 7, "new").when(d <= 30, "young").when(d <= 90, "mature")
            .otherwise("established"))


def volatility_level(std7: Column, avg7: Column, dialect: str = "export") -> Column:
    if dialect == "export":
        ratio = F.try_divide(std7, avg7)
        return (F.when(avg7 == 0, None).when(ratio < 0.3, "low_vol").when(ratio < 0.7, "medium_vol")
                .otherwise("high_vol"))
    return (F.when(std7 <= 0, None).when(std7 <= 2, "stable").when(std7 <= 10, "low_vol")
            .when(std7 <= 50, "medium_vol").otherwise("high_vol"))
