-- Request fields of every line where the access-log pattern occurs.
SELECT log, line_no,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 1) AS date,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 2) AS ip,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 3) AS user,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 4) AS method,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 5) AS key,
       regexp_extract(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"', 6) AS agent
FROM access_log_lines WHERE regexp_matches(line, '\[([^\n]+)\] ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) ([\p{L}\p{N}_:/\-\.@=]+) [\p{L}\p{N}_]+ ([\p{L}\p{N}_\.]+) ([\p{L}\p{N}_\-/\.%]+) \"[\p{L}\p{N}_/\.\- &%=?]+\" [\p{L}\p{N}_\- ]+ \"-\" \"([^\n]+)\"')
