-- Non-empty lines that do not match the access-log pattern.
SELECT log, line_no, line FROM access_log_lines
WHERE line <> '' AND NOT regexp_matches(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"')
