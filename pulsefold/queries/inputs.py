"""Input tables and the derived tables shared by many queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from pulsefold.plans.appointments.calendar import appointment_calendar
from pulsefold.plans.labs.patients import build_lab_patients
from pulsefold.plans.labs.results import detailed_results
from pulsefold.plans.labs.verdicts import days_tested
from pulsefold.plans.people import get_bookable_people
from pulsefold.plans.weights import latest_weights
from pulsefold.sources.tables import InputTables


class Inputs(InputTables):
    """A directory of input tables, plus lazily evaluated DataFrames derived from them."""

    @cached_property
    def weights(self) -> DataFrame:
        """Each person's latest weight."""
        return latest_weights(self["weigh_ins"])

    @cached_property
    def directory(self) -> DataFrame:
        """The lookup table of surnames and person ids that bookings are joined to."""
        return get_bookable_people(self["people"])

    @cached_property
    def calendar(self) -> DataFrame:
        """Appointments from the standard feeds, with parsed times."""
        return appointment_calendar(self["booking_slots"], self.directory)

    @cached_property
    def patients(self) -> DataFrame:
        """The people and survey answers matched to each lab number."""
        return build_lab_patients(
            self["lab_roster"], self["people"], self["cycle_surveys"]
        )

    @cached_property
    def detailed_results(self) -> DataFrame:
        """Blood results enriched with patient details, reference limits and a flag."""
        return detailed_results(self["lab_panels"], self.patients, self["lab_ranges"])

    @cached_property
    def days_tested(self) -> DataFrame:
        """Each person's blood test dates, with counts of low or high results."""
        return days_tested(
            self["lab_panels"], self["lab_roster"], self["people"], self["lab_ranges"]
        )
