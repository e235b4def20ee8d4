"""Definitions of the carrier and warehouse SCD Type 2 dimensions, which differ only in naming."""

from dataclasses import dataclass

from freightmart.schemas import STAR_TABLES


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension with one row per version of an entity.

    ``entity`` is also the feed column holding the entity's name. A change to the name or ``attribute`` creates
    a new version, valid from ``valid_from`` through ``valid_to`` inclusive. A null ``valid_to`` is open-ended.
    """

    entity: str
    attribute: str

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def name(self) -> str:
        return f"{self.entity}_name"

    @property
    def tracked(self) -> tuple[str, str]:
        return self.name, self.attribute

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"

    @property
    def columns(self) -> list[str]:
        return STAR_TABLES[self.table].names

    @property
    def master(self) -> str:
        return f"{self.entity}_master"

    @property
    def master_cells(self) -> tuple[str, ...]:
        return self.id, *self.tracked, "valid_from", "is_current"


CARRIER = Dimension("carrier", "service_tier")
WAREHOUSE = Dimension("warehouse", "region")
