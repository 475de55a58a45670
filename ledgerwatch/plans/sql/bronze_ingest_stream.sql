-- uses: decoded_messages
SELECT * FROM decoded_messages
