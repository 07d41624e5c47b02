-- Parsed behaviour rows whose kind is a page view.
SELECT * FROM ({parsed_behavior_log}) WHERE behavior = 'PV'
