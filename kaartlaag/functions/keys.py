"""Keys and display strings of register and region objects.

These are the expressions behind stable object identifiers: the house-number
key, the postcode-house key, the composite parking key, the region ids and
the global object id ``layer.id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _e(c: Column | str) -> Column:
    return F.coalesce(_c(c).cast("string"), F.lit(""))


def format_address(street, number, letter, addition) -> Column:
    """Street, number, letter and addition joined by single spaces.

    NULL street gives NULL; NULL number gives the street alone; NULL letter
    or addition is skipped.  Text is used as stored.
    """
    street, number = _c(street), _c(number)
    return (F.when(street.isNull(), F.lit(None).cast("string"))
            .when(number.isNull(), street)
            .otherwise(F.concat_ws(" ", street, number.cast("string"), _c(letter), _c(addition))))


def house_number_key(number, letter, addition) -> Column:
    """Lower-cased number, letter and addition without separators; NULL number gives NULL.

    Number 1 with addition '2' gives the same key as number 12, so the key
    is never unique on its own.
    """
    number = _c(number)
    return F.when(number.isNotNull(),
                  F.lower(F.concat(number.cast("string"), _e(letter), _e(addition))))


def postcode_house_key(postcode, number, letter, addition) -> Column:
    """Lower-cased postcode followed by the house-number key; NULL if either is NULL."""
    postcode = _c(postcode)
    hk = house_number_key(number, letter, addition)
    return F.when(postcode.isNotNull() & hk.isNotNull(), F.concat(F.lower(postcode), hk))


def postcode_prefixes(postcode) -> dict[str, Column]:
    """pc4, pc5 and pc6: the first 4 and 5 characters and the whole postcode, case kept."""
    p = _c(postcode)
    return {"pc4": F.substring(p, 1, 4), "pc5": F.substring(p, 1, 5), "pc6": p}


def composite_key(*cols) -> Column:
    """Parts joined by '.', a NULL part as empty text; the dots always stay."""
    return F.concat_ws(".", *[_e(c) for c in cols])


def object_id(layer: str | Column, local_id) -> Column:
    """Global object id: ``<layer>.<local id>``, verbatim."""
    lay = F.lit(layer) if isinstance(layer, str) else layer
    return F.concat(lay, F.lit("."), _c(local_id).cast("string"))


# Administrative levels and their numbers.
ADMIN_LEVELS = {"land": 0, "provincie": 1, "gemeente": 3, "wijk": 4, "buurt": 5}


def region_id(level, gm_code, gm_name, wk_code, wk_name, bu_code, bu_name, province) -> Column:
    """Region id by level; NULL marks a record the rules drop.

    gemeente: nl.<name>, or nl.<code> when the name is empty; dropped if that is 'nl.'.
    wijk: nl.<gemeente name>.<wijk name>, or nl.<gemeente code>.<wijk code>
    only when both names are empty; never dropped.
    buurt: nl.<code>.<name>, dropped when both are empty.
    provincie: nl.prov.<lower(name)>.  land: nederland.
    NULL parts read as empty text; nothing is trimmed.
    """
    lv = _c(level)
    gm_n, gm_c, wk_n, wk_c, bu_c, bu_n = (_e(x) for x in (gm_name, gm_code, wk_name, wk_code,
                                                           bu_code, bu_name))
    gem = F.when(gm_n != "", F.concat(F.lit("nl."), gm_n)).otherwise(F.concat(F.lit("nl."), gm_c))
    wijk = F.when((gm_n == "") & (wk_n == ""),
                  F.concat(F.lit("nl."), gm_c, F.lit("."), wk_c)).otherwise(
        F.concat(F.lit("nl."), gm_n, F.lit("."), wk_n))
    buurt = F.concat(F.lit("nl."), bu_c, F.lit("."), bu_n)
    return (F.when(lv == "gemeente", F.when(gem != "nl.", gem))
            .when(lv == "wijk", wijk)
            .when(lv == "buurt", F.when((bu_c != "") | (bu_n != ""), buurt))
            .when(lv == "provincie", F.concat(F.lit("nl.prov."), F.lower(_e(province))))
            .when(lv == "land", F.lit("nederland")))


def admin_level(level) -> Column:
    """Numeric administrative level of a level name."""
    lv = _c(level)
    out = None
    for name, n in ADMIN_LEVELS.items():
        out = F.when(lv == name, F.lit(n)) if out is None else out.when(lv == name, F.lit(n))
    return out
