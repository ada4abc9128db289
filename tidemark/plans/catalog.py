"""Every named job by name, for command-line runs and for checking against its SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import actors, devices, games, graph, graph_seasons, hosts, metrics, star, streams, users, visits, warehouse, web

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "user_daily_active": users.user_daily_active,
    "users_cumulated_backfill": users.users_cumulated_backfill,
    "users_cumulated_step": users.users_cumulated_step,
    "users_cumulated_step_newest_first": users.users_cumulated_step_newest_first,
    "users_cumulated_daily_loop": users.users_cumulated_daily_loop,
    "user_activity_calendar": users.user_activity_calendar,
    "user_activity_bitmask": users.user_activity_bitmask,
    "user_activity_bitmask_legacy": users.user_activity_bitmask_legacy,
    "user_active_in_pattern": users.user_active_in_pattern,
    "active_user_counts": users.active_user_counts,
    "user_cohort_retention": users.user_cohort_retention,
    "actors_cumulative_backfill": actors.actors_cumulative_backfill,
    "actor_year_spine": actors.actor_year_spine,
    "actor_cumulative_films": actors.actor_cumulative_films,
    "actor_quality_class": actors.actor_quality_class,
    "actor_is_active": actors.actor_is_active,
    "actor_change_streaks": actors.actor_change_streaks,
    "actors_scd_backfill": actors.actors_scd_backfill,
    "actors_scd_increment": actors.actors_scd_increment,
    "actors_scd_yearly_loop": actors.actors_scd_yearly_loop,
    "actor_class_as_of": actors.actor_class_as_of,
    "actor_class_transitions": actors.actor_class_transitions,
    "actor_year_over_year": actors.actor_year_over_year,
    "actor_films_key_violations": actors.actor_films_key_violations,
    "game_fact_load": games.game_fact_load,
    "game_details_dedup": games.game_details_dedup,
    "player_status_flags": games.player_status_flags,
    "player_clock_minutes": games.player_clock_minutes,
    "player_not_with_team_rate": games.player_not_with_team_rate,
    "player_season_over_season": games.player_season_over_season,
    "team_season_records": games.team_season_records,
    "game_details_key_violations": games.game_details_key_violations,
    "games_key_violations": games.games_key_violations,
    "game_vertices": graph.game_vertices,
    "player_vertices": graph.player_vertices,
    "team_vertices": graph.team_vertices,
    "plays_in_edges": graph.plays_in_edges,
    "player_pair_edges": graph.player_pair_edges,
    "player_pair_edges_by_team": graph.player_pair_edges_by_team,
    "plays_on_edges": graph.plays_on_edges,
    "graph_load": graph.graph_load,
    "player_out_edges": graph.player_out_edges,
    "user_device_daily_map": devices.user_device_daily_map,
    "user_devices_cumulated_backfill": devices.user_devices_cumulated_backfill,
    "user_devices_cumulated_step": devices.user_devices_cumulated_step,
    "user_devices_cumulated_step_keep_first": devices.user_devices_cumulated_step_keep_first,
    "user_device_datelist_rows": devices.user_device_datelist_rows,
    "user_device_bitmask": devices.user_device_bitmask,
    "browser_daily_activity": devices.browser_daily_activity,
    "devices_key_violations": devices.devices_key_violations,
    "hosts_cumulated_backfill": hosts.hosts_cumulated_backfill,
    "hosts_cumulated_step": hosts.hosts_cumulated_step,
    "host_daily_metrics": hosts.host_daily_metrics,
    "host_daily_unique_visitors_approx": hosts.host_daily_unique_visitors_approx,
    "user_daily_hits": metrics.user_daily_hits,
    "user_metric_array_backfill": metrics.user_metric_array_backfill,
    "user_metric_array_step": metrics.user_metric_array_step,
    "user_metric_array_step_unpadded": metrics.user_metric_array_step_unpadded,
    "metric_array_length_histogram": metrics.metric_array_length_histogram,
    "metric_array_sum": metrics.metric_array_sum,
    "metric_array_to_days": metrics.metric_array_to_days,
    "metric_array_daily_rollup": metrics.metric_array_daily_rollup,
    "host_metric_arrays_backfill": metrics.host_metric_arrays_backfill,
    "host_metric_arrays_daily_loop": metrics.host_metric_arrays_daily_loop,
    "web_events_validation": web.web_events_validation,
    "web_events_dedup": web.web_events_dedup,
    "late_arrival_days": web.late_arrival_days,
    "web_events_stream_ingest": streams.web_events_stream_ingest,
    "stream_user_daily_hits": streams.stream_user_daily_hits,
    "stream_host_hourly_hits": streams.stream_host_hourly_hits,
    "stream_users_cumulated": streams.stream_users_cumulated,
    "user_devices_cumulated_daily_loop": devices.user_devices_cumulated_daily_loop,
    "hosts_cumulated_daily_loop": hosts.hosts_cumulated_daily_loop,
    "host_activity_bitmask": hosts.host_activity_bitmask,
    "host_metric_arrays_step": metrics.host_metric_arrays_step,
    "stream_late_hit_corrections": streams.stream_late_hit_corrections,
    "stream_user_metric_arrays": streams.stream_user_metric_arrays,
    "warehouse_load": warehouse.warehouse_load,
    "late_hits_repair": warehouse.late_hits_repair,
    "user_sessions": visits.user_sessions,
    "user_journeys": visits.user_journeys,
    "user_growth_accounting": users.user_growth_accounting,
    "host_daily_metrics_history": hosts.host_daily_metrics_history,
    "host_period_visitors": hosts.host_period_visitors,
    "player_team_history": games.player_team_history,
    "box_score_reconciliation": games.box_score_reconciliation,
    "user_device_groups": devices.user_device_groups,
    "player_head_to_head_scores": graph.player_head_to_head_scores,
    "film_cast_at_release": actors.film_cast_at_release,
    "player_absence_impact": games.player_absence_impact,
    "graph_season_loop": graph_seasons.graph_season_loop,
    "host_traffic_alerts": hosts.host_traffic_alerts,
    "user_return_forecast": users.user_return_forecast,
    "web_star_load": star.web_star_load,
}
