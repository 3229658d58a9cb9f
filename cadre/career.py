"""Career-specific configuration."""

from dataclasses import dataclass

from cadre.labels import ROMAN_STEPS


@dataclass(frozen=True)
class Career:
    """Configuration for a career's membership filter, grades and appointed role levels.

    Attributes:
        title: Case-insensitive substring that a member's job title must contain.
        class_steps: Pairs of uppercase class name and step count, from junior to senior.
        role_family: Code of the family of appointed roles that reports break down by level.
        role_aliases: Alternative registry codes for that family.
        top_role_level: The family's highest level; the lowest is 1.
        placeholder_marker: Role codes and activities containing this text are treated as missing.
            The default matches every spelling of "Sem informação", but also matches valid
            activities such as "CHEFE DE INFORMATICA".
    """

    title: str = "ANALISTA EM TECNOL DA INFORMACAO"
    class_steps: tuple[tuple[str, int], ...] = (
        ("A", 5),
        ("B", 6),
        ("C", 6),
        ("ESPECIAL", 3),
    )
    role_family: str = "FCE"
    role_aliases: tuple[str, ...] = ("FEX",)
    top_role_level: int = 17
    placeholder_marker: str = "INFORMA"

    def __post_init__(self) -> None:
        if not self.title.strip():
            raise ValueError(
                "A career needs a title: an empty one would match everybody."
            )
        if not all(1 <= steps <= len(ROMAN_STEPS) for _, steps in self.class_steps):
            raise ValueError(f"A class has between 1 and {len(ROMAN_STEPS)} steps.")

    @property
    def classes(self) -> list[str]:
        """Class names, ordered from junior to senior."""
        return [name for name, _ in self.class_steps]

    @property
    def ladder(self) -> list[str]:
        """All valid grade labels, ordered from lowest to highest."""
        return [
            f"{name.capitalize()}-{step}"
            for name, steps in self.class_steps
            for step in ROMAN_STEPS[:steps]
        ]


IT_ANALYSTS = Career()
