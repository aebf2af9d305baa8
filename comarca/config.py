"""Fixed parameters of the regional statistics jobs.

Every value that shapes a result lives here, so that a job can be rerun for
another year, another census layout or other map settings without touching
the operators.  The code maps below repair codes that the official sources
publish wrongly; they are part of the data definition and must stay exactly
as written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Census report: two southern departments are printed under wrong codes.
CENSUS_RECODE = {"94015": "94014", "94008": "94007"}

# Employment records: one department is published under its old code.
EMPLOYMENT_RECODE = {"06217": "06218"}

# The capital is published as its own province; reports fold it into Buenos Aires.
PROVINCE_RECODE = {"CABA": "Buenos Aires"}

# School register: the capital's schools carry the old commune codes 02101..02115;
# commune k becomes department 02000 + 7k.  Apply exactly once: 02105 is both a
# source and a target.
SCHOOL_RECODE = {
    "02101": "02007", "02102": "02014", "02103": "02021", "02104": "02028",
    "02105": "02035", "02106": "02042", "02107": "02049", "02108": "02056",
    "02109": "02063", "02110": "02070", "02111": "02077", "02112": "02084",
    "02113": "02091", "02114": "02098", "02115": "02105",
}

# Census age bands, inclusive: kindergarten, primary and secondary school age.
AGE_BANDS = (
    ("pop_kindergarten", 3, 5),
    ("pop_primary", 6, 12),
    ("pop_secondary", 13, 17),
)

# Register offer flags that define a school level, with the level's label.
LEVEL_FLAGS = (
    ("nivel_inicial_jardin", "Jardin"),
    ("primario", "Primaria"),
    ("secundario", "Secundaria"),
)

# The fourteen offer flags of the school register, in register order.
OFFER_FLAGS = (
    "comun", "especial", "adultos", "artistica", "hospitalaria", "intercultural",
    "encierro", "servicios_complementarios", "nivel_inicial_maternal",
    "nivel_inicial_jardin", "primario", "secundario", "secundario_tecnico",
    "superior_no_universitario",
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every job; override per run with ``dataclasses.replace``."""

    report_year: int = 2022
    # Census sheets: rows below this index are preamble and header.
    census_first_row: int = 13
    # Census sheets are segmented in slices of this many row positions per task.
    census_slice_rows: int = 16_384
    block_start: str = "AREA"
    block_end: str = "Total"
    census_recode: dict = field(default_factory=lambda: dict(CENSUS_RECODE))
    employment_recode: dict = field(default_factory=lambda: dict(EMPLOYMENT_RECODE))
    province_recode: dict = field(default_factory=lambda: dict(PROVINCE_RECODE))
    school_recode: dict = field(default_factory=lambda: dict(SCHOOL_RECODE))
    women: str = "Mujeres"
    mainstream_flag: str = "comun"
    # Maps: features whose centroid lies at or south of this latitude are dropped.
    min_centroid_y: float = -60.0
    employment_cap: int = 40_000
    school_cap: int = 400
    # Labels: line width of wrapped sector names; rows in each share extreme.
    label_width: int = 40
    extremes_k: int = 5
    top_k: int = 5


DEFAULTS = Settings()
