"""Builders for raw GDP file records used in tests. All countries and figures are synthetic."""

import json
from datetime import datetime


def make_file_record(
    file_id: int, dataset_id: int, file_kind: str, body: str | None, day=1, status=200
) -> dict:
    return {
        "file_id": file_id,
        "dataset_id": dataset_id,
        "file_kind": file_kind,
        "saved_at": datetime(2025, 1, day),
        "http_status": status,
        "body": body,
    }


def gdp_page(*rows: tuple[str, str]) -> str:
    cells = "".join(
        f"<tr><td>{name}<td>{gdp_millions}"
        for name, gdp_millions in [("Total", "1"), *rows]
    )
    return f"<table class=wikitable><tr><th>Country<th>Forecast{cells}</table>"


def region_page(region: str, *countries: str) -> str:
    lines = "\n".join(countries)
    return f"<div class=fancy><table><tr><th>{region}<td><p>{lines}</table></div>"


def make_staged_extract(*rows: tuple[str | None, str | None]) -> str:
    names, gdp_millions = (
        dict(enumerate(column)) for column in zip(("Total", "1"), *rows)
    )
    return json.dumps({"('Country', '')": names, "('IMF', 'Forecast')": gdp_millions})


def make_api_responses(dataset_id: int, labels: dict, series: dict) -> list[dict]:
    countries = {code: {"label": label} for code, label in labels.items()}
    return [
        make_file_record(
            100 * dataset_id,
            dataset_id,
            "api_countries",
            json.dumps({"countries": countries}),
        ),
        make_file_record(
            100 * dataset_id + 1,
            dataset_id,
            "api_values",
            json.dumps({"values": {"NGDPD": series}}),
        ),
    ]
