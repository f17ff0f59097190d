SELECT logged_at, user_name, session_id,
       json_int(panel, 'Index') AS panel_index, json_flag(panel, 'IncludePanel') AS include_panel,
       json_int(sub_panel, 'Index') AS sub_panel_index,
       json_flag(sub_panel, 'IncludeSubPanel') AS include_sub_panel,
       json_int(sub_panel, 'MinimumCount') AS minimum_count,
       json_int(item, 'Index') AS panel_item_index, resource_id AS concept_id,
       json_text(item, 'Resource.UniversalId') AS universal_id,
       json_text(item, 'NumericFilter.FilterType') AS numeric_filter_type,
       json_text(item, 'NumericFilter.Filter[0]') AS numeric_filter_value1,
       json_text(item, 'NumericFilter.Filter[1]') AS numeric_filter_value2,
       if(json_text(panel, 'DateFilter.Start.Date') = '0001-01-01T00:00:00', NULL,
          json_time(panel, 'DateFilter.Start.Date')) AS date_filter_start,
       json_text(panel, 'DateFilter.Start.Increment') AS date_filter_start_increment,
       json_text(panel, 'DateFilter.Start.DateIncrementType') AS date_filter_start_increment_type,
       if(json_text(panel, 'DateFilter.End.Date') = '0001-01-01T00:00:00', NULL,
          json_time(panel, 'DateFilter.End.Date')) AS date_filter_end,
       json_text(panel, 'DateFilter.End.Increment') AS date_filter_end_increment,
       json_text(panel, 'DateFilter.End.DateIncrementType') AS date_filter_end_increment_type,
       json_text(sub_panel, 'JoinSequence.SequenceType') AS join_sequence_type,
       json_text(sub_panel, 'JoinSequence.DateIncrementType') AS join_sequence_date_type,
       json_text(sub_panel, 'JoinSequence.Increment') AS join_sequence_increment,
       request_id, action_id, action_name, request_path, source_context
FROM items
