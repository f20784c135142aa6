"""Registry of all reports by name, for the CLI and other tools that let users select a report."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trialhouse.learning import portfolios, safety_flags, termination
from trialhouse.plans import (
    analyses,
    audits,
    countries,
    dashboard,
    facilities,
    innovation,
    listings,
    lookups,
    networks,
    progress,
    reconciliation,
    sketches,
    success,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        lookups.lookup_clinical_studies_main,
        lookups.lookup_arm_groups,
        lookups.lookup_clinical_results,
        lookups.lookup_collaborators,
        lookups.lookup_contacts,
        lookups.lookup_interventions,
        lookups.lookup_locations,
        lookups.lookup_responsible_parties,
        lookups.lookup_safety_outcomes,
        lookups.lookup_birds_eye_by_sponsor,
        lookups.lookup_birds_eye_by_status,
        lookups.lookup_location_countries,
        lookups.lookup_removed_countries,
        lookups.lookup_citations,
        audits.profile_staging_layer,
        audits.audit_key_uniqueness,
        audits.audit_foreign_keys,
        audits.audit_candidate_keys,
        audits.audit_duplicate_keys,
        audits.audit_singleton_keys,
        audits.audit_duplicate_records,
        audits.list_duplicate_records,
        audits.audit_orphans,
        audits.suggest_key_repairs,
        audits.audit_stale_studies,
        audits.audit_dedup_loss,
        listings.experimental_arm_sponsors,
        listings.drug_sponsors,
        listings.primary_safety_sponsors,
        listings.secondary_safety_sponsors,
        listings.drug_collaborators,
        listings.sponsor_eligibility,
        listings.listing_previews,
        dashboard.completed_by_collaborator_class,
        dashboard.terminated_by_collaborator_class,
        dashboard.gender_by_sponsor_class,
        dashboard.enrollment_comparison,
        dashboard.status_comparison,
        dashboard.condition_comparison,
        analyses.large_trial_interventions,
        analyses.safety_issues_by_type,
        analyses.non_safety_issues_by_type,
        analyses.result_type_shares,
        analyses.female_only_by_phase,
        analyses.drug_studies,
        analyses.below_average_enrollment,
        analyses.dual_safety_studies,
        success.study_overview,
        success.collaborator_success_rates,
        success.country_success_rates,
        success.busiest_cities_by_country,
        success.intervention_success_rates,
        success.safety_share_by_sponsor_class,
        countries.country_withdrawals,
        facilities.resolve_facilities,
        facilities.match_submitted_sites,
        facilities.facility_success_rates,
        reconciliation.reconcile_datasets,
        reconciliation.sponsor_name_crosswalk,
        innovation.condition_crowding,
        innovation.entry_into_treated_conditions,
        innovation.untreated_conditions,
        innovation.new_drug_share_by_year,
        innovation.sponsor_concentration_by_year,
        progress.drug_phase_progression,
        progress.time_to_trial_end,
        progress.results_disclosure_by_sponsor,
        networks.collaboration_components,
        networks.collaboration_influence,
        networks.study_families,
        sketches.approx_key_counts,
        sketches.approx_enrollment_quantiles,
        sketches.approx_frequent_values,
        termination.predict_termination,
        safety_flags.infer_safety_flags,
        portfolios.cluster_sponsor_portfolios,
    )
}
