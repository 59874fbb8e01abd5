-- uses: staged
SELECT * FROM staged WHERE chain = 'ethereum'
