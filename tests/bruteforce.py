"""Plain pandas versions of the star-schema facts, for comparing query results row by row."""

from __future__ import annotations

import os

import pandas as pd

PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
DEFAULT = "NOT_A_STATION"


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def parse(text: pd.Series) -> pd.Series:
    ok = text.fillna("").str.match(PATTERN)
    out = pd.to_datetime(text.where(ok), format="%Y-%m-%dT%H:%M:%S%z", errors="coerce", utc=True)
    return out


def local(ts: pd.Series) -> pd.Series:
    return ts.dt.tz_convert("Europe/Paris")


def stations(folder: str) -> pd.DataFrame:
    reg = read(folder, "station_registry")
    f = pd.DataFrame(list(reg["fields"].map(lambda x: x if x is not None else {})))
    st = pd.DataFrame(
        {
            "station_id": f.get("uic_code").fillna(DEFAULT),
            "station_name": f.get("alias_libelle_noncontraint").fillna(DEFAULT),
            "station_county_code": f.get("departement_numero"),
            "station_county_name": f.get("departement_libellemin"),
            "station_category": f.get("segmentdrg_libelle"),
            "station_number_of_platforms": f.get("gare_nbpltf"),
        }
    )
    default = pd.DataFrame(
        [{c: DEFAULT for c in st.columns} | {"station_number_of_platforms": -999}]
    )
    return pd.concat([st, default], ignore_index=True)


def temperatures(folder: str) -> pd.DataFrame:
    t = read(folder, "county_temperatures")
    tmax = t["tmax_c"].where(~(t["tmax_c"] < t["tmin_c"]), t["tmin_c"])
    return pd.DataFrame(
        {
            "tdate": pd.to_datetime(t["date"]).dt.date,
            "county_code": t["code_insee_departement"],
            "min_temperature": t["tmin_c"],
            "max_temperature": tmax,
            "avg_temperature": t["tmoy_c"],
        }
    )


def _fact(folder: str, reports: pd.DataFrame) -> pd.DataFrame:
    st = stations(folder)[["station_id", "station_county_code"]]
    rows = reports.merge(st, on="station_id", how="inner")
    rows["day"] = local(rows["date_and_time"]).dt.date
    temps = temperatures(folder)
    out = rows.merge(
        temps, left_on=["station_county_code", "day"], right_on=["county_code", "tdate"], how="left"
    )
    return out


def loss_fact(folder: str) -> pd.DataFrame:
    raw = read(folder, "loss_reports")
    typed = pd.DataFrame(
        {
            "date_and_time": parse(raw["date"]),
            "station_id": raw["code_uic"].fillna(DEFAULT),
            "property_nature": raw["nature_objets"],
            "property_type": raw["type_objets"],
        }
    )
    return _fact(folder, typed)


def found_fact(folder: str) -> pd.DataFrame:
    raw = read(folder, "found_reports")
    typed = pd.DataFrame(
        {
            "date_and_time": parse(raw["date"]),
            "recovery_date": parse(raw["date_restitution"]),
            "station_id": raw["code_uic"].fillna(DEFAULT),
            "property_nature": raw["nature_objets"],
            "property_type": raw["type_objets"],
        }
    )
    out = _fact(folder, typed)
    early = out["recovery_date"] < out["date_and_time"]
    out.loc[early, "recovery_date"] = out.loc[early, "date_and_time"]
    out["delay_before_recovery"] = (out["recovery_date"] - out["date_and_time"]).dt.total_seconds() / 3600.0
    return out


def rows_of(df) -> list[tuple]:
    """Spark rows as sorted tuples with floats rounded, for order-free comparison."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df), key=lambda t: tuple((x is None, str(x)) for x in t))
