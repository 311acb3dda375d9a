"""Registry of the queries and live tables that can be run by name."""

from ticketmill.history import changes, flow, service_levels, states, timeline
from ticketmill.loads import refresh
from ticketmill.models import assignee, issue_type, resolution_time
from ticketmill.plans import documents, export, tables, wide
from ticketmill.quality import contradictions, integrity, profile, repeats, volumes
from ticketmill.reports import backlog, fields, labels, links, people, speed, sprints
from ticketmill.streaming.comments import COMMENT_LISTS, DAILY_ACTIVITY
from ticketmill.streaming.edits import CHANGELOG, CURRENT_STATUS

QUERIES = {
    query.__name__: query
    for query in (
        export.issue_export,
        export.issue_export_all_projects,
        export.issue_lists_as_json,
        export.issues_parent_table,
        tables.issue_export_paged,
        tables.child_labels,
        tables.child_comments,
        tables.child_custom_fields,
        tables.child_changelog,
        documents.unnest_two_levels,
        wide.custom_fields_wide,
        refresh.changed_issues_since,
        volumes.load_audit,
        volumes.largest_issues,
        integrity.source_reference_check,
        repeats.source_repeated_rows,
        repeats.duplicate_issue_keys,
        profile.export_column_profile,
        contradictions.issue_date_check,
        contradictions.history_consistency_check,
        changes.issue_field_history,
        states.issue_state_as_of,
        states.comment_status_context,
        timeline.issue_activity_timeline,
        flow.time_in_status,
        flow.status_transitions,
        flow.cumulative_flow,
        flow.reopened_issues,
        service_levels.sla_breaches,
        backlog.backlog_daily,
        backlog.open_issue_aging,
        backlog.issue_counts_rollup,
        backlog.top_open_issues,
        speed.resolution_time_stats,
        speed.first_response_time,
        speed.approx_comment_delay_percentiles,
        people.assignee_workload,
        people.user_role_summary,
        people.assignee_handoffs,
        people.approx_active_users,
        fields.custom_field_usage,
        fields.custom_option_counts,
        fields.story_points_delivered,
        sprints.sprint_report,
        labels.label_pairs,
        links.issue_key_mentions,
        links.issue_hierarchy,
        links.duplicate_issue_groups,
        issue_type.issue_type_prediction,
        resolution_time.resolution_time_prediction,
        assignee.assignee_suggestion,
    )
}

LIVE_TABLES = {
    table.name: table
    for table in (COMMENT_LISTS, DAILY_ACTIVITY, CHANGELOG, CURRENT_STATUS)
}
