-- Every answered chat message as lower-case words without ASCII punctuation or stop words.
WITH stop_words AS (SELECT ['yet', 'hello', 'assist', 'today', 'has', 'which', 'now', 'tell', 'from', 'try', 'ya', '1', '2', 'may', 'let', 'my', 'so', 'have', 'your', 'do', 'don''t', 'me', 'ask', 'us', 'our', 'take', 'really', 'about', 'waiting', 'soon', 'yes', 'please', 'how', 'what', 'where', 'when', 'can', 'hi', 'sorry', 'i', 'we', 'help', 'you', 'shopee', 'chat', 'content', 'type', 'not', 'supported', 'check', 'message', 'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'] AS words),
chats AS (SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies),
cleaned AS (
  SELECT source_file, row_no, responded_message AS m,
         CASE WHEN responded_message IS NOT NULL THEN array_to_string(list_filter(string_split_regex(regexp_replace(lower(responded_message), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '' AND NOT list_contains(stop_words.words, w)), ' ') END AS c
  FROM chats, stop_words
)
SELECT source_file AS _file, row_no AS _row, c AS Clean_Message,
       CASE WHEN m IS NOT NULL THEN CAST(CASE WHEN c = '' THEN 0 ELSE len(string_split(c, ' ')) END AS BIGINT) END AS Word_Count
FROM cleaned
